-- Expected rows from each series' wall-clock span, with missing and null shares.
WITH s AS (
    SELECT source_type, station_id, indicator_code, CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(*) FILTER (WHERE value_numeric IS NULL) AS BIGINT) AS null_value_rows,
           min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
    FROM measurements GROUP BY source_type, station_id, indicator_code
), e AS (
    SELECT *, CASE WHEN source_type = 'pollen' THEN 'daily' ELSE 'hourly' END AS expected_grain,
           CAST(round((epoch(last_observed_at) - epoch(first_observed_at))
                      / CASE WHEN source_type = 'pollen' THEN 86400 ELSE 3600 END) AS BIGINT) + 1
               AS expected_rows
    FROM s
), m AS (SELECT *, greatest(expected_rows - row_count, 0) AS missing_rows FROM e)
SELECT source_type, station_id, indicator_code, row_count, expected_grain, expected_rows,
       missing_rows,
       CAST(round(100.0 * missing_rows / nullif(expected_rows, 0), 2) AS DECIMAL(5, 2)) AS missing_pct,
       null_value_rows,
       CAST(round(100.0 * null_value_rows / nullif(row_count, 0), 2) AS DECIMAL(5, 2)) AS null_value_pct,
       first_observed_at, last_observed_at
FROM m

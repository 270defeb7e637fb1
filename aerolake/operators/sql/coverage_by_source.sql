-- Rows, codes, null readings and span per source type and station.
SELECT source_type, station_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT indicator_code) AS INTEGER) AS indicator_count,
       CAST(count(*) FILTER (WHERE value_numeric IS NULL) AS BIGINT) AS null_value_rows,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM measurements
GROUP BY source_type, station_id
ORDER BY source_type, station_id

-- One summary row over the whole raw table.
SELECT CAST(count(*) AS BIGINT) AS measurement_rows,
       CAST(count(DISTINCT source_type) AS INTEGER) AS source_type_count,
       CAST(count(DISTINCT station_id) AS INTEGER) AS station_count,
       CAST(count(DISTINCT indicator_code) AS INTEGER) AS indicator_count,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       CAST(count(*) FILTER (WHERE value_numeric IS NULL) AS BIGINT) AS null_value_rows
FROM measurements

-- Zero-based position of each air-quality reading within its series-day.
WITH staged AS (
    SELECT source_type,
           source_type || ':' || CAST(station_id AS VARCHAR) AS station_key,
           source_type || ':' || indicator_code AS indicator_key,
           station_id, observed_at, observed_at AS observed_at_local,
           CAST(observed_at AS DATE) AS observed_date,
           CAST(year(observed_at) * 10000 + month(observed_at) * 100 + day(observed_at) AS INTEGER) AS date_key,
           CAST(hour(observed_at) AS INTEGER) AS observed_clock_hour,
           local_hour_occurrence, 'Europe/Tallinn' AS source_timezone_name,
           indicator_code, indicator_name, value_numeric, source_row_hash, extracted_at
    FROM measurements
)
SELECT station_key, indicator_key, observed_at, local_hour_occurrence,
       CAST(row_number() OVER (PARTITION BY station_key, indicator_key, observed_date
                               ORDER BY observed_at, local_hour_occurrence, source_row_hash) - 1 AS BIGINT)
           AS slot_sequence_in_day
FROM staged WHERE source_type = 'air_quality'

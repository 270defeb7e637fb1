-- Daily pollen roll-up with independent maxima.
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
SELECT station_key, indicator_key, date_key, source_type, station_id, observed_date,
       max(observed_at) AS observed_at, indicator_code, indicator_name,
       max(value_numeric) AS value_numeric, CAST(count(*) AS BIGINT) AS measurements_in_day,
       max(extracted_at) AS extracted_at
FROM staged WHERE source_type = 'pollen'
GROUP BY station_key, indicator_key, source_type, station_id, observed_date, date_key,
         indicator_code, indicator_name

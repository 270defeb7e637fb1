-- Composite keys repeated in the raw table and in both facts.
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
), pollen AS (
    SELECT station_key, indicator_key, date_key, source_type, station_id, observed_date,
           max(observed_at) AS observed_at, indicator_code, indicator_name,
           max(value_numeric) AS value_numeric, CAST(count(*) AS BIGINT) AS measurements_in_day
    FROM staged WHERE source_type = 'pollen'
    GROUP BY station_key, indicator_key, source_type, station_id, observed_date, date_key,
             indicator_code, indicator_name
)
SELECT 'grain:raw' AS check_name,
       concat_ws('|', source_type, CAST(station_id AS VARCHAR), strftime(observed_at, '%Y-%m-%d %H:%M:%S'),
                 indicator_code, CAST(local_hour_occurrence AS VARCHAR)) AS key_text,
       CAST(count(*) AS BIGINT) AS occurrences
FROM measurements
GROUP BY source_type, station_id, observed_at, indicator_code, local_hour_occurrence
HAVING count(*) > 1
UNION ALL
SELECT 'grain:fct_air_quality_hourly',
       concat_ws('|', station_key, indicator_key, CAST(date_key AS VARCHAR),
                 CAST(observed_clock_hour AS VARCHAR), CAST(local_hour_occurrence AS VARCHAR)),
       CAST(count(*) AS BIGINT)
FROM staged WHERE source_type = 'air_quality'
GROUP BY station_key, indicator_key, date_key, observed_clock_hour, local_hour_occurrence
HAVING count(*) > 1
UNION ALL
SELECT 'grain:fct_pollen_daily',
       concat_ws('|', station_key, indicator_key, CAST(date_key AS VARCHAR)),
       CAST(count(*) AS BIGINT)
FROM pollen
GROUP BY station_key, indicator_key, date_key
HAVING count(*) > 1

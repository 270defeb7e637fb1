-- Fact keys missing from their dimensions.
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
), dim_indicator AS (
    SELECT indicator_key, indicator_code, indicator_name FROM (
        SELECT *, row_number() OVER (PARTITION BY indicator_key
                                     ORDER BY length(indicator_name) DESC, indicator_name DESC) AS rn
        FROM (SELECT DISTINCT indicator_key, indicator_code, indicator_name FROM staged) n
    ) r WHERE rn = 1
), pollen AS (
    SELECT station_key, indicator_key, date_key, source_type, station_id, observed_date,
           max(observed_at) AS observed_at, indicator_code, indicator_name,
           max(value_numeric) AS value_numeric, CAST(count(*) AS BIGINT) AS measurements_in_day
    FROM staged WHERE source_type = 'pollen'
    GROUP BY station_key, indicator_key, source_type, station_id, observed_date, date_key,
             indicator_code, indicator_name
)
SELECT 'relationships:fct_air_quality_hourly.station_key' AS check_name, station_key AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM staged WHERE source_type = 'air_quality'
  AND station_key NOT IN (SELECT station_key FROM station_list WHERE station_key IS NOT NULL)
GROUP BY station_key
UNION ALL
SELECT 'relationships:fct_air_quality_hourly.indicator_key', indicator_key, CAST(count(*) AS BIGINT)
FROM staged WHERE source_type = 'air_quality'
  AND indicator_key NOT IN (SELECT indicator_key FROM dim_indicator)
GROUP BY indicator_key
UNION ALL
SELECT 'relationships:fct_pollen_daily.station_key', station_key, CAST(count(*) AS BIGINT)
FROM pollen
WHERE station_key NOT IN (SELECT station_key FROM station_list WHERE station_key IS NOT NULL)
GROUP BY station_key
UNION ALL
SELECT 'relationships:fct_pollen_daily.indicator_key', indicator_key, CAST(count(*) AS BIGINT)
FROM pollen WHERE indicator_key NOT IN (SELECT indicator_key FROM dim_indicator)
GROUP BY indicator_key

-- Each air-quality reading with its day's counts and completeness verdict.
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
), days AS (
    SELECT station_key, indicator_key, observed_date,
           CAST(count(*) AS BIGINT) AS measurements_in_day,
           CAST(count(DISTINCT observed_clock_hour) AS BIGINT) AS distinct_clock_hours_in_day,
           observed_date = make_date(year(observed_date), 3, 31) - CAST(dayofweek(make_date(year(observed_date), 3, 31)) AS INTEGER) AS is_spring_forward_day,
           observed_date = make_date(year(observed_date), 10, 31) - CAST(dayofweek(make_date(year(observed_date), 10, 31)) AS INTEGER) AS is_autumn_fallback_day
    FROM staged WHERE source_type = 'air_quality'
    GROUP BY station_key, indicator_key, observed_date
), expected AS (
    SELECT *,
           CAST(CASE WHEN is_spring_forward_day THEN 23 WHEN is_autumn_fallback_day THEN 25 ELSE 24 END AS INTEGER) AS expected_measurements_in_day,
           CAST(CASE WHEN is_spring_forward_day THEN 23 ELSE 24 END AS INTEGER) AS expected_distinct_clock_hours_in_day
    FROM days
)
SELECT s.station_id, s.observed_at, s.indicator_code, s.local_hour_occurrence,
       e.measurements_in_day, e.distinct_clock_hours_in_day,
       e.measurements_in_day = e.expected_measurements_in_day
           AND e.distinct_clock_hours_in_day = e.expected_distinct_clock_hours_in_day AS is_complete_day_series
FROM staged s
JOIN expected e USING (station_key, indicator_key, observed_date)
WHERE s.source_type = 'air_quality'

-- Every staged reading with station, canonical indicator and hourly-fact fields by hash.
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
), fact AS (
    SELECT s.station_key, s.indicator_key, s.source_type, s.station_id, s.observed_at,
           s.observed_at_local, s.observed_date, s.date_key, s.observed_clock_hour AS hour_key,
           s.local_hour_occurrence AS hour_occurrence_in_day,
           CAST(row_number() OVER (PARTITION BY s.station_key, s.indicator_key, s.observed_date
                                   ORDER BY s.observed_at, s.local_hour_occurrence, s.source_row_hash) - 1 AS BIGINT)
               AS slot_sequence_in_day,
           s.observed_clock_hour, s.source_timezone_name, s.indicator_code, s.value_numeric,
           s.source_row_hash, s.extracted_at, e.measurements_in_day, e.distinct_clock_hours_in_day,
           e.expected_measurements_in_day, e.expected_distinct_clock_hours_in_day,
           e.is_spring_forward_day, e.is_autumn_fallback_day,
           e.is_spring_forward_day OR e.is_autumn_fallback_day AS is_expected_dst_transition_day,
           e.measurements_in_day = e.expected_measurements_in_day
               AND e.distinct_clock_hours_in_day = e.expected_distinct_clock_hours_in_day AS is_complete_day_series,
           e.measurements_in_day > e.distinct_clock_hours_in_day AS has_repeated_clock_hour,
           e.distinct_clock_hours_in_day < 24 AS has_missing_clock_hour,
           e.measurements_in_day > e.distinct_clock_hours_in_day OR e.distinct_clock_hours_in_day < 24
               AS has_repeated_or_skipped_clock_hour,
           NOT (e.measurements_in_day = e.expected_measurements_in_day
                AND e.distinct_clock_hours_in_day = e.expected_distinct_clock_hours_in_day)
               AS has_unexpected_clock_pattern
    FROM staged s JOIN expected e USING (station_key, indicator_key, observed_date)
    WHERE s.source_type = 'air_quality'
), dim_indicator AS (
    SELECT indicator_key, indicator_code, indicator_name FROM (
        SELECT *, row_number() OVER (PARTITION BY indicator_key
                                     ORDER BY length(indicator_name) DESC, indicator_name DESC) AS rn
        FROM (SELECT DISTINCT indicator_key, indicator_code, indicator_name FROM staged) n
    ) r WHERE rn = 1
)
SELECT s.source_type, s.station_key, st.station_id, st.station_name, st.city_name, s.indicator_key,
       d.indicator_code, d.indicator_name, s.observed_at, s.observed_date, s.date_key, f.hour_key,
       f.hour_occurrence_in_day, f.slot_sequence_in_day, s.observed_clock_hour,
       s.source_timezone_name, f.is_expected_dst_transition_day, f.is_complete_day_series,
       f.has_repeated_or_skipped_clock_hour, f.has_unexpected_clock_pattern, s.value_numeric,
       s.source_row_hash, s.extracted_at
FROM staged s
LEFT JOIN station_list st ON st.station_key = s.station_key
LEFT JOIN dim_indicator d ON d.indicator_key = s.indicator_key
LEFT JOIN fact f ON f.source_row_hash = s.source_row_hash

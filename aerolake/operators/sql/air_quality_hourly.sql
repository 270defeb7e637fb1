-- Flagship hourly view: slots with station, calendar, hour label and wind sector.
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
), slots AS (
    SELECT station_key, station_id, observed_date, date_key, hour_key, hour_occurrence_in_day,
           min(observed_at) AS slot_first_observed_at, max(observed_at) AS slot_last_observed_at,
           bool_and(is_complete_day_series) AS all_loaded_indicators_have_complete_day_series,
           bool_or(has_repeated_or_skipped_clock_hour) AS any_indicator_has_clock_anomaly,
           bool_or(has_unexpected_clock_pattern) AS any_indicator_has_unexpected_clock_pattern,
           bool_or(is_expected_dst_transition_day) AS is_expected_dst_transition_day,
           CAST(count(*) AS BIGINT) AS indicators_present_in_slot,
           max(value_numeric) FILTER (WHERE indicator_code = 'so2') AS so2,
           max(value_numeric) FILTER (WHERE indicator_code = 'no2') AS no2,
           max(value_numeric) FILTER (WHERE indicator_code = 'co') AS co,
           max(value_numeric) FILTER (WHERE indicator_code = 'o3') AS o3,
           max(value_numeric) FILTER (WHERE indicator_code = 'pm10') AS pm10,
           max(value_numeric) FILTER (WHERE indicator_code = 'pm2_5') AS pm2_5,
           max(value_numeric) FILTER (WHERE indicator_code = 'temp') AS temp,
           max(value_numeric) FILTER (WHERE indicator_code = 'hum') AS hum,
           max(value_numeric) FILTER (WHERE indicator_code = 'rain') AS rain,
           max(value_numeric) FILTER (WHERE indicator_code = 'press') AS press,
           max(value_numeric) FILTER (WHERE indicator_code = 'rad') AS rad,
           max(value_numeric) FILTER (WHERE indicator_code = 'wd10') AS wd10,
           max(value_numeric) FILTER (WHERE indicator_code = 'ws10') AS ws10
    FROM fact
    GROUP BY station_key, station_id, observed_date, date_key, hour_key, hour_occurrence_in_day
), numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY station_key, observed_date
                                      ORDER BY slot_first_observed_at, hour_key, hour_occurrence_in_day) - 1 AS BIGINT)
               AS slot_sequence_in_day
    FROM slots
)
SELECT n.station_key, st.station_id, st.station_name, st.city_name, n.observed_date, n.date_key,
       CAST(year(n.observed_date) AS INTEGER) AS year_number,
       CAST(quarter(n.observed_date) AS INTEGER) AS quarter_number,
       CAST(month(n.observed_date) AS INTEGER) AS month_number,
       strftime(n.observed_date, '%B') AS month_name, strftime(n.observed_date, '%b') AS month_short,
       CAST(day(n.observed_date) AS INTEGER) AS day_number,
       CAST(week(n.observed_date) AS INTEGER) AS iso_week_number,
       CAST(isodow(n.observed_date) AS INTEGER) AS day_of_week_number,
       strftime(n.observed_date, '%A') AS day_name, strftime(n.observed_date, '%a') AS day_short,
       n.hour_key, n.hour_occurrence_in_day, n.slot_sequence_in_day, n.hour_key AS hour_number,
       lpad(CAST(n.hour_key AS VARCHAR), 2, '0') || ':00' AS hour_label,
       n.slot_first_observed_at AS observed_at, n.slot_last_observed_at,
       n.indicators_present_in_slot, n.all_loaded_indicators_have_complete_day_series,
       n.any_indicator_has_clock_anomaly, n.any_indicator_has_unexpected_clock_pattern,
       n.is_expected_dst_transition_day, n.so2, n.no2, n.co, n.o3, n.pm10, n.pm2_5, n.temp, n.wd10,
       n.ws10, w.sector_code AS wind_sector, w.sector_name AS wind_sector_name, n.hum, n.rain,
       n.press, n.rad
FROM numbered n
LEFT JOIN station_list st ON st.station_key = n.station_key
LEFT JOIN wind_sectors w
  ON (w.wraps_around AND (n.wd10 >= w.min_degree OR n.wd10 < w.max_degree))
  OR (NOT w.wraps_around AND n.wd10 >= w.min_degree AND n.wd10 < w.max_degree)

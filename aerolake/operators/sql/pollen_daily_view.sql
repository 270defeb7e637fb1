-- Daily pollen fact with station, canonical indicator name and calendar.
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
SELECT p.station_key, st.station_id, st.station_name, st.city_name, p.observed_date, p.date_key,
       CAST(year(p.observed_date) AS INTEGER) AS year_number,
       CAST(quarter(p.observed_date) AS INTEGER) AS quarter_number,
       CAST(month(p.observed_date) AS INTEGER) AS month_number,
       strftime(p.observed_date, '%B') AS month_name, strftime(p.observed_date, '%b') AS month_short,
       CAST(day(p.observed_date) AS INTEGER) AS day_number,
       CAST(week(p.observed_date) AS INTEGER) AS iso_week_number,
       CAST(isodow(p.observed_date) AS INTEGER) AS day_of_week_number,
       strftime(p.observed_date, '%A') AS day_name, strftime(p.observed_date, '%a') AS day_short,
       p.indicator_key, d.indicator_code, d.indicator_name, p.observed_at, p.value_numeric,
       p.measurements_in_day, p.indicator_name AS fact_indicator_name
FROM pollen p
LEFT JOIN station_list st ON st.station_key = p.station_key
LEFT JOIN dim_indicator d ON d.indicator_key = p.indicator_key

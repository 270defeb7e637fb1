WITH hourly AS (
    SELECT station_id, indicator_code, date_trunc('hour', observed_at) AS h, max(value_numeric) AS v
    FROM measurements
    WHERE source_type = 'air_quality' AND indicator_code IN ('pm10', 'no2', 'o3')
        AND value_numeric IS NOT NULL
    GROUP BY ALL
),
means AS (
    SELECT a.station_id, a.h, round(avg(b.v), 6) AS m
    FROM hourly a JOIN hourly b
        ON a.station_id = b.station_id AND b.h BETWEEN a.h - INTERVAL 7 HOUR AND a.h
    WHERE a.indicator_code = 'o3' AND b.indicator_code = 'o3'
    GROUP BY ALL
    HAVING count(*) >= 6
),
periods AS (
    SELECT station_id, indicator_code, h::DATE AS d, round(avg(v), 6) AS figure
    FROM hourly WHERE indicator_code = 'pm10' GROUP BY ALL HAVING count(*) >= 18
    UNION ALL
    SELECT station_id, 'o3', h::DATE, max(m) FROM means GROUP BY ALL HAVING count(*) >= 18
    UNION ALL
    SELECT station_id, indicator_code, h::DATE, v FROM hourly WHERE indicator_code = 'no2'
),
limits(indicator_code, limit_value, allowed) AS (VALUES ('pm10', 50, 35), ('no2', 200, 18), ('o3', 120, 25))
SELECT station_id, year(d)::INT AS year_number, indicator_code, count(*) AS valid_periods,
    count(*) FILTER (figure > limit_value) AS exceedances, max(figure) AS highest_figure,
    allowed, count(*) FILTER (figure > limit_value) <= allowed AS within_limit
FROM periods JOIN limits USING (indicator_code)
GROUP BY station_id, year(d), indicator_code, allowed

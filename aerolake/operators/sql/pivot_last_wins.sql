-- Nine readings per station and timestamp; the last row in (time, occurrence) order wins.
WITH ranked AS (
    SELECT station_id, observed_at, indicator_code, value_numeric,
           row_number() OVER (PARTITION BY station_id, observed_at, indicator_code
                              ORDER BY local_hour_occurrence DESC) AS rn
    FROM measurements WHERE source_type = 'air_quality'
), last AS (SELECT * FROM ranked WHERE rn = 1)
SELECT station_id, observed_at,
       max(value_numeric) FILTER (WHERE indicator_code = 'so2') AS so2,
       max(value_numeric) FILTER (WHERE indicator_code = 'no2') AS no2,
       max(value_numeric) FILTER (WHERE indicator_code = 'co') AS co,
       max(value_numeric) FILTER (WHERE indicator_code = 'o3') AS o3,
       max(value_numeric) FILTER (WHERE indicator_code = 'pm10') AS pm10,
       max(value_numeric) FILTER (WHERE indicator_code = 'pm2_5') AS pm2_5,
       max(value_numeric) FILTER (WHERE indicator_code = 'temp') AS temp,
       max(value_numeric) FILTER (WHERE indicator_code = 'wd10') AS wd10,
       max(value_numeric) FILTER (WHERE indicator_code = 'ws10') AS ws10
FROM last GROUP BY station_id, observed_at

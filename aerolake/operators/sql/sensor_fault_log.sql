-- Runs of six hours or more without a value, or with one value other than 0, over a full calendar of hours.
WITH hourly AS (
    SELECT station_id, indicator_code, date_trunc('hour', observed_at) AS h, max(value_numeric) AS v
    FROM measurements WHERE source_type = 'air_quality' GROUP BY ALL
), calendar AS (
    SELECT station_id, indicator_code, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h
    FROM hourly GROUP BY station_id, indicator_code
), filled AS (
    SELECT c.station_id, c.indicator_code, c.h, v,
           row_number() OVER (PARTITION BY c.station_id, c.indicator_code ORDER BY c.h)
           - row_number() OVER (PARTITION BY c.station_id, c.indicator_code, v ORDER BY c.h) AS island
    FROM calendar c LEFT JOIN hourly USING (station_id, indicator_code, h)
)
SELECT station_id, indicator_code, CAST(min(h) AS TIMESTAMP) AS first_hour, CAST(max(h) AS TIMESTAMP) AS last_hour,
       count(*) AS hours, CASE WHEN v IS NULL THEN 'silent' ELSE 'stuck' END AS fault, v AS stuck_value
FROM filled WHERE v IS NULL OR v <> 0
GROUP BY station_id, indicator_code, v, island HAVING count(*) >= 6

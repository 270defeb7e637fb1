-- Meteorological season of every observed month name.
WITH m AS (SELECT DISTINCT strftime(CAST(observed_at AS DATE), '%B') AS month_name FROM measurements)
SELECT month_name,
       CASE WHEN month_name IN ('December', 'January', 'February') THEN 'Winter'
            WHEN month_name IN ('March', 'April', 'May') THEN 'Spring'
            WHEN month_name IN ('June', 'July', 'August') THEN 'Summer'
            WHEN month_name IN ('September', 'October', 'November') THEN 'Autumn' END AS season
FROM m

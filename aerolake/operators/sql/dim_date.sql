-- Date dimension of the observed dates.
WITH d AS (SELECT DISTINCT CAST(observed_at AS DATE) AS d FROM measurements)
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date_value,
       CAST(year(d) AS INTEGER) AS year_number, CAST(quarter(d) AS INTEGER) AS quarter_number,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name,
       strftime(d, '%b') AS month_short, CAST(day(d) AS INTEGER) AS day_number,
       CAST(week(d) AS INTEGER) AS iso_week_number, CAST(isodow(d) AS INTEGER) AS day_of_week_number,
       strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_short
FROM d

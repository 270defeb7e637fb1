-- Month and weekday labels that sort in calendar order.
WITH d AS (SELECT DISTINCT CAST(observed_at AS DATE) AS observed_date FROM measurements)
SELECT observed_date,
       repeat(' ', 12 - month(observed_date)) || strftime(observed_date, '%b') AS month_short_sorted,
       repeat(' ', 7 - isodow(observed_date)) || strftime(observed_date, '%a') AS day_short_sorted,
       lpad(CAST(month(observed_date) AS VARCHAR), 2, '0') || ' - ' || strftime(observed_date, '%B') AS month_label,
       CAST(isodow(observed_date) AS VARCHAR) || ' - ' || strftime(observed_date, '%a') AS day_label
FROM d

-- Spring-forward and autumn-fallback Sundays of every observed date's year.
WITH d AS (SELECT DISTINCT CAST(observed_at AS DATE) AS observed_date FROM measurements),
c AS (
    SELECT observed_date,
           make_date(year(observed_date), 3, 31) - CAST(dayofweek(make_date(year(observed_date), 3, 31)) AS INTEGER) AS spring_forward_date,
           make_date(year(observed_date), 10, 31) - CAST(dayofweek(make_date(year(observed_date), 10, 31)) AS INTEGER) AS autumn_fallback_date
    FROM d
)
SELECT observed_date, spring_forward_date, autumn_fallback_date,
       observed_date = spring_forward_date AS is_spring_forward_day,
       observed_date = autumn_fallback_date AS is_autumn_fallback_day
FROM c

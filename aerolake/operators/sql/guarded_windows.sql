-- October 2025 per source minus its excluded dates, as runs chunked by the window size.
WITH src AS (SELECT source_key, max_window_days FROM source_config),
excl AS (
    SELECT DISTINCT source_key, excluded_date AS day FROM excluded_dates
    WHERE excluded_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
),
days AS (
    SELECT s.source_key, s.max_window_days, CAST(d AS DATE) AS day
    FROM src s, generate_series(TIMESTAMP '2025-10-01', TIMESTAMP '2025-10-31', INTERVAL 1 DAY) AS t(d)
),
kept AS (SELECT * FROM days WHERE (source_key, day) NOT IN (SELECT source_key, day FROM excl)),
runs AS (
    SELECT source_key, max_window_days, min(day) AS run_start, max(day) AS run_end
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY source_key ORDER BY day) AS INTEGER) AS grp
          FROM kept) x
    GROUP BY source_key, max_window_days, grp
),
windows AS (
    SELECT source_key, run_start + CAST(i * max_window_days AS INTEGER) AS window_start,
           least(run_start + CAST(i * max_window_days + max_window_days - 1 AS INTEGER), run_end) AS window_end
    FROM runs, generate_series(0, CAST(ceil((run_end - run_start + 1) / max_window_days::DOUBLE) AS BIGINT) - 1) AS t(i)
),
counts AS (SELECT source_key, CAST(count(*) AS INTEGER) AS excluded_days FROM excl GROUP BY source_key)
SELECT s.source_key, w.window_start, w.window_end, coalesce(c.excluded_days, 0) AS excluded_days
FROM src s
LEFT JOIN windows w USING (source_key)
LEFT JOIN counts c USING (source_key)

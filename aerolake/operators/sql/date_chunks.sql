-- Each payload's fetch window cut into windows of at most seven days.
SELECT payload_id, CAST(i AS INTEGER) AS chunk_index,
       fetch_start + CAST(i * 7 AS INTEGER) AS chunk_start,
       least(fetch_start + CAST(i * 7 + 6 AS INTEGER), fetch_end) AS chunk_end
FROM feed_payloads,
     generate_series(0, CAST(ceil((fetch_end - fetch_start + 1) / 7.0) AS BIGINT) - 1) AS t(i)
WHERE fetch_start <= fetch_end

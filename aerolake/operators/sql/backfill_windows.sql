-- Every configured source paired with every 30-day chunk of 2025-09-01 to 2025-12-31.
SELECT source_key, source_type, station_id,
       DATE '2025-09-01' + CAST(i * 30 AS INTEGER) AS chunk_start,
       least(DATE '2025-09-01' + CAST(i * 30 + 29 AS INTEGER), DATE '2025-12-31') AS chunk_end
FROM source_config,
     generate_series(0, CAST(ceil((DATE '2025-12-31' - DATE '2025-09-01' + 1) / 30.0) AS BIGINT) - 1) AS t(i)

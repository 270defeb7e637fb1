-- Next incremental window per source as of 2025-12-31, 31 days at most, bootstrap 2024-01-01.
WITH r AS (
    SELECT c.source_key, coalesce(p.watermark_date, l.watermark_date) AS s,
           (SELECT coalesce(max(watermark_date) FILTER (WHERE pipeline_name = 'hourly_ingest'),
                            max(watermark_date) FILTER (WHERE pipeline_name = 'hourly_ingest_v1'))
            FROM watermarks) AS g
    FROM source_config c
    LEFT JOIN watermarks p ON p.pipeline_name = 'hourly_ingest:' || c.source_key
    LEFT JOIN watermarks l ON l.pipeline_name = 'hourly_ingest_v1:' || c.source_key
), f AS (
    SELECT source_key, s,
           CASE WHEN s IS NULL AND g IS NOT NULL THEN g + 1
                WHEN s IS NULL THEN DATE '2024-01-01'
                WHEN g > s THEN g + 1 ELSE s + 1 END AS raw_from,
           CASE WHEN s IS NULL AND g IS NOT NULL THEN 'legacy_global_watermark'
                WHEN s IS NULL THEN 'bootstrap_start'
                WHEN g > s THEN 'stored_watermark_promoted_from_legacy'
                ELSE 'stored_watermark' END AS rule
    FROM r
), c AS (
    SELECT source_key,
           CASE WHEN s IS NOT NULL AND raw_from > DATE '2025-12-31' THEN DATE '2025-12-31' ELSE raw_from END AS from_date,
           CASE WHEN s IS NOT NULL AND raw_from > DATE '2025-12-31' THEN rule || '_clamped_today' ELSE rule END AS watermark_source
    FROM f
)
SELECT source_key, from_date,
       CASE WHEN from_date <= DATE '2025-12-31' THEN least(DATE '2025-12-31', from_date + 30)
            ELSE DATE '2025-12-31' END AS to_date,
       CASE WHEN from_date <= DATE '2025-12-31'
            THEN least(least(DATE '2025-12-31', from_date + 30), DATE '2025-12-30') END AS target_date,
       from_date <= DATE '2025-12-31' AS has_work,
       watermark_source
FROM c

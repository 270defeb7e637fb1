-- Each source's watermark under the current name, else the legacy one, and the global one.
WITH g AS (
    SELECT coalesce(max(watermark_date) FILTER (WHERE pipeline_name = 'hourly_ingest'),
                    max(watermark_date) FILTER (WHERE pipeline_name = 'hourly_ingest_v1')) AS global_watermark
    FROM watermarks
)
SELECT c.source_key, coalesce(p.watermark_date, l.watermark_date) AS source_watermark,
       CASE WHEN p.watermark_date IS NOT NULL THEN p.pipeline_name
            WHEN l.watermark_date IS NOT NULL THEN l.pipeline_name END AS source_watermark_name,
       g.global_watermark
FROM source_config c
LEFT JOIN watermarks p ON p.pipeline_name = 'hourly_ingest:' || c.source_key
LEFT JOIN watermarks l ON l.pipeline_name = 'hourly_ingest_v1:' || c.source_key
CROSS JOIN g

-- All watermarks in name order.
SELECT pipeline_name, watermark_date, updated_at FROM watermarks ORDER BY pipeline_name

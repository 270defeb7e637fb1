-- The ten newest audit rows.
SELECT ingestion_audit_id, created_at, batch_id, source_key, source_type, station_id,
       window_start, window_end, rows_read, records_upserted, duplicate_records, split_events,
       status
FROM ingestion_audit
ORDER BY created_at DESC, ingestion_audit_id DESC
LIMIT 10

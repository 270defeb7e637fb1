-- Staged source types outside the accepted list.
SELECT 'accepted_values:stage_measurements.source_type' AS check_name, source_type AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM measurements
WHERE source_type IS NOT NULL AND source_type NOT IN ('air_quality', 'pollen')
GROUP BY source_type

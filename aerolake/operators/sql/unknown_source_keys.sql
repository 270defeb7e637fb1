-- Requested source keys that are not configured, from the default request list.
WITH req AS (
    SELECT unnest(['air_quality_station_101, pollen_station_801',
                   ' air_quality_station_9999 ,,air_quality_station_101']) AS request
), pieces AS (
    SELECT DISTINCT trim(unnest(string_split(request, ','))) AS source_key FROM req
)
SELECT source_key FROM pieces
WHERE source_key <> '' AND source_key NOT IN (SELECT source_key FROM source_config)

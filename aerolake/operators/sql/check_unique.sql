-- Repeated non-null values in the dimension columns declared unique.
SELECT 'unique:dim_station.station_key' AS check_name, station_key AS value,
       CAST(count(*) AS BIGINT) AS occurrences
FROM station_list WHERE station_key IS NOT NULL GROUP BY station_key HAVING count(*) > 1
UNION ALL
SELECT 'unique:dim_wind_direction.sector_id', CAST(sector_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM wind_sectors WHERE sector_id IS NOT NULL GROUP BY sector_id HAVING count(*) > 1
UNION ALL
SELECT 'unique:dim_wind_direction.sector_code', sector_code, CAST(count(*) AS BIGINT)
FROM wind_sectors WHERE sector_code IS NOT NULL GROUP BY sector_code HAVING count(*) > 1

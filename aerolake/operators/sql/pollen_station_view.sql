-- Every pollen reading with its date, tagged with the default scope.
SELECT 'pollen_all_stations' AS dataset_scope, station_id, observed_at,
       CAST(observed_at AS DATE) AS observed_date, indicator_code, indicator_name, value_numeric
FROM measurements WHERE source_type = 'pollen'

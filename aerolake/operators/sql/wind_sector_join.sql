-- Compass sector of every wd10 reading by a circular range match.
SELECT m.station_id, m.observed_at, m.local_hour_occurrence, m.value_numeric,
       w.sector_code, w.sector_name
FROM measurements m
LEFT JOIN wind_sectors w
  ON (w.wraps_around AND (m.value_numeric >= w.min_degree OR m.value_numeric < w.max_degree))
  OR (NOT w.wraps_around AND m.value_numeric >= w.min_degree AND m.value_numeric < w.max_degree)
WHERE m.source_type = 'air_quality' AND m.indicator_code = 'wd10'

-- The raw table without occurrence and hash.
SELECT source_type, station_id, observed_at, indicator_code, indicator_name, value_numeric,
       extracted_at
FROM measurements

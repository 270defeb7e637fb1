-- One canonical (longest, then greatest) name per indicator key.
WITH names AS (
    SELECT DISTINCT source_type || ':' || indicator_code AS indicator_key, source_type,
           indicator_code, indicator_name
    FROM measurements
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY indicator_key
                                 ORDER BY length(indicator_name) DESC, indicator_name DESC) AS rn,
           count(indicator_name) OVER (PARTITION BY indicator_key) AS variants
    FROM names
)
SELECT indicator_key, source_type, indicator_code, indicator_name,
       CASE WHEN source_type = 'pollen' THEN 'daily' ELSE 'hourly' END AS expected_grain,
       CAST(variants AS BIGINT) AS source_name_variant_count
FROM ranked WHERE rn = 1

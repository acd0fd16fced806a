WITH bases AS (
    SELECT DISTINCT field_key,
           lower(trim(regexp_replace(field_key, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS plain,
           IF(regexp_matches(plain, '^[a-z]'), plain, 'f_' || plain) AS base
    FROM {{ waiting_fields }}
), ranked AS (
    SELECT field_key,
           base,
           row_number() OVER (PARTITION BY base ORDER BY field_key <> base, field_key)
               + IF(base IN ('source_id', 'source_object'), 1, 0) AS place
    FROM bases
)
SELECT field_key,
       IF(place = 1, base, base || '__' || place) AS column_name,
       column_name IN ('user', 'order', 'table', 'group', 'select', 'where', 'from') AS needs_quotes
FROM ranked

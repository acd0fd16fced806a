-- One row per top-level member of each object payload, with its value in every form.
SELECT buffered.id,
       buffered.status,
       buffered.received_at,
       member.key AS field_key,
       CAST(member.value AS VARCHAR) AS json_value,
       member.value ->> '$' AS text_value,
       CASE
           WHEN member.type = 'VARCHAR' THEN 'string'
           WHEN member.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(member.type)
           WHEN regexp_full_match(text_value, '-?[0-9]+') THEN 'integer'
           ELSE 'decimal'
       END AS json_type,
       IF(regexp_full_match(text_value, '\s*[+-]?[0-9]+\s*'), TRY_CAST(text_value AS BIGINT), NULL) AS bigint_value,
       TRY_CAST(bigint_value AS INTEGER) AS int_value,
       text_value <> '' AND int_value IS NULL AS is_bad_integer
FROM {{ buffer_rows }} AS buffered, json_each(buffered.payload) AS member
WHERE json_type(buffered.payload) = 'OBJECT'

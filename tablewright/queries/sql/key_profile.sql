SELECT field_key,
       count(*) AS row_count,
       count(*) / (SELECT count(*) FROM {{ waiting_rows }} WHERE json_type(payload) = 'OBJECT') AS share,
       count(*) FILTER (json_type = 'string') AS string_count,
       count(*) FILTER (json_type = 'integer') AS integer_count,
       count(*) FILTER (json_type = 'decimal') AS decimal_count,
       count(*) FILTER (json_type = 'boolean') AS boolean_count,
       count(*) FILTER (json_type = 'null') AS null_count,
       count(*) FILTER (json_type = 'array') AS array_count,
       count(*) FILTER (json_type = 'object') AS object_count,
       count(*) FILTER (text_value = '') AS empty_count,
       min(bigint_value) FILTER (json_type = 'integer') AS min_integer,
       max(bigint_value) FILTER (json_type = 'integer') AS max_integer
FROM {{ waiting_fields }}
GROUP BY field_key

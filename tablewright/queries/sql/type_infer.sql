SELECT field_key,
       count(*) FILTER (text_value <> '') AS value_count,
       CASE
           WHEN value_count = 0 THEN 'text'
           WHEN value_count = count(*) FILTER (json_type IN ('array', 'object')) THEN 'json'
           WHEN field_key = 'timestamp' OR ends_with(field_key, '_at') OR ends_with(field_key, '_date') THEN 'text'
           WHEN value_count = count(int_value) FILTER (json_type = 'integer') THEN 'integer'
           WHEN value_count = count(bigint_value) FILTER (json_type = 'integer') THEN 'bigint'
           ELSE 'text'
       END AS column_type
FROM {{ waiting_fields }}
GROUP BY field_key

SELECT id, field_key, json_type, IF(json_type IN ('array', 'object'), NULL, text_value) AS scalar_text, json_value
FROM {{ buffer_fields }}

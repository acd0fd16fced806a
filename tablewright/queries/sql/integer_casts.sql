SELECT id, field_key, text_value, int_value, is_bad_integer AS lenient_error, int_value IS NULL AS strict_error
FROM {{ buffer_fields }}
WHERE field_key IN ('quantity', 'price_cents', 'age', 'rating') AND text_value IS NOT NULL

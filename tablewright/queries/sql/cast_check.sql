WITH integer_columns (entity, field_key) AS (
    VALUES ('orders', 'quantity'), ('orders', 'price_cents'), ('users', 'age'), ('feedback', 'rating')
)
SELECT id, entity, field_key AS column_name, text_value
FROM {{ entity_route }}
JOIN integer_columns USING (entity)
JOIN {{ waiting_fields }} USING (id, field_key)
WHERE is_bad_integer

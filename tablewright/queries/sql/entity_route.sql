WITH address_keys (entity, field_key) AS (
    VALUES ('orders', 'customer_email'),
           ('users', 'email_address'),
           ('users', 'email'),
           ('feedback', 'user'),
           ('feedback', 'email')
), routes AS (
    SELECT DISTINCT id, entity
    FROM {{ waiting_fields }}
    JOIN address_keys USING (field_key)
    WHERE text_value <> '' OR (text_value = '' AND entity = 'orders')
)
SELECT id, coalesce(entity, 'unrouted') AS entity
FROM {{ waiting_rows }}
LEFT JOIN routes USING (id)

SELECT id AS source_id,
       object_name AS source_object,
       payload ->> 'customer_email' AS customer_email,
       payload ->> 'item' AS item,
       TRY_CAST(payload ->> 'quantity' AS INTEGER) AS quantity,
       TRY_CAST(payload ->> 'price_cents' AS INTEGER) AS price_cents,
       payload ->> 'ordered_at' AS ordered_at,
       payload ->> 'notes' AS notes,
       CAST(payload -> 'items' AS VARCHAR) AS items
FROM {{ waiting_rows }}
WHERE customer_email IS NOT NULL AND id NOT IN (SELECT id FROM {{ cast_check }} WHERE entity = 'orders')

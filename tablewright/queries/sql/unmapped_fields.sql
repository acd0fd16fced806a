WITH read_keys (entity, keys) AS (
    VALUES ('orders', 'customer_email item quantity price_cents ordered_at notes items'),
           ('users', 'email email_address name full_name plan signed_up signup_date age company referral_code tags'),
           ('feedback', 'user email rating score comment feedback submitted_at timestamp')
), routes AS (
    SELECT id, string_agg(entity, '+' ORDER BY entity) AS route, string_split(string_agg(keys, ' '), ' ') AS read
    FROM {{ entity_route }}
    JOIN read_keys USING (entity)
    WHERE id NOT IN (SELECT id FROM {{ cast_check }})
    GROUP BY id
)
SELECT route, field_key, count(*) AS lost_values, route_rows, min(id) AS example_id
FROM (SELECT *, count(*) OVER (PARTITION BY route) AS route_rows FROM routes)
JOIN {{ waiting_fields }} USING (id)
WHERE text_value <> '' AND NOT list_contains(read, field_key)
GROUP BY route, field_key, route_rows

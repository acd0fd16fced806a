SELECT id, object_name, raw_payload
FROM {{ waiting_rows }}
ORDER BY id
LIMIT 50

SELECT delivery_id, bucket, object_name, event_type, message_id
FROM {{ decoded_deliveries }}
WHERE outcome = 'accepted'

-- Every delivery with the fields of its envelope and its outcome.
WITH parsed AS (
    SELECT delivery_id,
           delivered_at,
           TRY_CAST(body AS JSON) AS envelope,
           envelope -> 'message' AS message,
           message -> 'attributes' AS attributes
    FROM push_envelopes
), checked AS (
    SELECT *,
           [envelope -> 'subscription', message -> 'data', message -> 'messageId', message -> 'publishTime'] AS texts,
           [attributes -> 'bucketId', attributes -> 'objectId'] AS names
    FROM parsed
)
SELECT delivery_id,
       delivered_at,
       coalesce(attributes ->> 'bucketId', '') AS bucket,
       coalesce(attributes ->> 'objectId', '') AS object_name,
       coalesce(attributes ->> 'eventType', '') AS event_type,
       coalesce(message ->> 'messageId', '') AS message_id,
       CASE
           WHEN json_type(message) IS DISTINCT FROM 'OBJECT' OR json_type(attributes) <> 'OBJECT' THEN 'invalid'
           WHEN list_bool_or([json_type(field) <> 'VARCHAR' FOR field IN texts]) THEN 'invalid'
           WHEN event_type <> 'OBJECT_FINALIZE' THEN 'ignored'
           WHEN list_bool_or([json_type(field) <> 'VARCHAR' FOR field IN names]) THEN 'invalid'
           ELSE 'accepted'
       END AS outcome
FROM checked

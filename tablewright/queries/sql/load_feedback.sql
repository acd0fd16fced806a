SELECT id AS source_id,
       object_name AS source_object,
       coalesce(nullif(payload ->> 'user', ''), nullif(payload ->> 'email', '')) AS email,
       payload ->> 'user' AS "user",
       TRY_CAST(payload ->> 'rating' AS INTEGER) AS rating,
       payload ->> 'score' AS score,
       payload ->> 'comment' AS comment,
       payload ->> 'feedback' AS feedback,
       payload ->> 'submitted_at' AS submitted_at,
       payload ->> 'timestamp' AS "timestamp"
FROM {{ waiting_rows }}
WHERE email IS NOT NULL AND id NOT IN (SELECT id FROM {{ cast_check }} WHERE entity = 'feedback')

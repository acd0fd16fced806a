WITH announced AS (
    SELECT bucket, object_name, count(*) AS announcements FROM {{ notification_decode }} GROUP BY ALL
), staged AS (
    SELECT bucket, object_name, count(*) AS copies, max(received_at) AS staged_at FROM staging_raw GROUP BY ALL
)
SELECT bucket,
       object_name,
       CASE
           WHEN staged_at >= updated_at THEN 'leftover'
           WHEN updated_at IS NOT NULL THEN IF(announcements > 0, 'waiting', 'unannounced')
           ELSE IF(copies > 0, 'done', 'missing')
       END AS object_state,
       coalesce(announcements, 0) AS deliveries,
       coalesce(copies, 0) AS staged_rows
FROM bucket_objects
FULL JOIN announced USING (bucket, object_name)
LEFT JOIN staged USING (bucket, object_name)

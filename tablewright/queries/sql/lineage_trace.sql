WITH live AS (
    SELECT source_id AS id,
           min(source_object) AS first_object,
           count(*) FILTER (entity = 'orders') AS orders,
           count(*) FILTER (entity = 'users') AS users,
           count(*) FILTER (entity = 'feedback') AS feedback
    FROM {{ live_rows }}
    WHERE source_id IS NOT NULL
    GROUP BY source_id
)
SELECT id AS source_id,
       coalesce(object_name, first_object) AS source_object,
       status AS buffer_status,
       coalesce(orders, 0) AS orders_rows,
       coalesce(users, 0) AS users_rows,
       coalesce(feedback, 0) AS feedback_rows,
       CASE WHEN status IS NULL THEN 'live' WHEN orders IS NULL THEN 'buffer' ELSE 'both' END AS found_in
FROM staging_raw
FULL JOIN live USING (id)

WITH batched AS (
    SELECT id, (row_number() OVER (ORDER BY id) + 9) // 10 AS cycle_no
    FROM {{ waiting_rows }}
    WHERE status = 'pending'
), failures AS (
    SELECT DISTINCT cycle_no, entity, true AS has_failed FROM batched JOIN {{ cast_check }} USING (id)
), routes AS (
    SELECT cycle_no, id, entity, has_failed, entity <> 'unrouted' AND has_failed IS NULL AS has_landed
    FROM batched
    JOIN {{ entity_route }} USING (id)
    LEFT JOIN failures USING (cycle_no, entity)
)
SELECT cycle_no,
       min(id) AS first_id,
       max(id) AS last_id,
       count(*) FILTER (has_landed AND entity = 'orders') AS orders_loaded,
       count(*) FILTER (has_landed AND entity = 'users') AS users_loaded,
       count(*) FILTER (has_landed AND entity = 'feedback') AS feedback_loaded,
       CAST(count(DISTINCT entity) FILTER (has_failed) AS INTEGER) AS failed_loads,
       IF(failed_loads = 3, 'rejected', 'accepted') AS verdict,
       IF(failed_loads = 3, 0, 10 - count(DISTINCT id) FILTER (has_landed)) AS lost_rows
FROM routes
GROUP BY cycle_no
HAVING count(DISTINCT id) = 10

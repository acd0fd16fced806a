WITH held AS (
    SELECT entity, source_id AS id, count(*) AS held_rows FROM {{ live_rows }} GROUP BY ALL
)
SELECT id,
       entity,
       CASE WHEN verdict = 'rejected' THEN verdict WHEN held_rows > 0 THEN 'already_loaded' ELSE 'loaded' END
           AS outcome,
       coalesce(held_rows, IF(outcome = 'loaded', 1, 0)) AS copies
FROM {{ entity_route }}
JOIN {{ row_verdicts }} USING (id)
JOIN staging_raw USING (id)
LEFT JOIN held USING (entity, id)
WHERE status = 'processing'

WITH judged AS (
    SELECT id,
           CAST(count(*) FILTER (entity <> 'unrouted') AS INTEGER) AS entity_count,
           id IN (SELECT id FROM {{ cast_check }}) AS has_bad_integer
    FROM {{ entity_route }}
    GROUP BY id
)
SELECT id,
       IF(entity_count = 0 OR has_bad_integer, 'rejected', 'accepted') AS verdict,
       CASE WHEN entity_count = 0 THEN 'unrouted' WHEN has_bad_integer THEN 'cast_failed' ELSE 'ok' END AS reason,
       entity_count
FROM judged

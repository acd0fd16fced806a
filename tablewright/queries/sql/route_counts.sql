WITH routes AS (
    SELECT id, entity, count(*) OVER (PARTITION BY id) AS entity_count
    FROM {{ entity_route }}
)
SELECT entity, count(id) AS row_count, count(id) FILTER (entity_count > 1) AS shared_rows
FROM (VALUES ('orders'), ('users'), ('feedback'), ('unrouted')) AS entities (entity)
LEFT JOIN routes USING (entity)
GROUP BY entity

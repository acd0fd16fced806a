WITH arrivals AS (
    SELECT entity,
           EXISTS (FROM {{ cast_check }} AS bad WHERE bad.id = routed.id AND bad.entity = routed.entity) AS is_bad,
           EXISTS (FROM {{ live_rows }} AS live WHERE source_id = routed.id AND live.entity = routed.entity) AS is_held
    FROM {{ entity_route }} AS routed
)
SELECT 'dev_' || entity AS table_name,
       row_count AS rows_before,
       count(*) FILTER (NOT is_bad) AS rows_affected,
       count(*) FILTER (is_bad) AS bad_rows,
       count(*) FILTER (is_held AND NOT is_bad) AS repeated_ids,
       rows_before + rows_affected AS rows_after
FROM {{ live_table_state }}
LEFT JOIN arrivals USING (entity)
GROUP BY entity, row_count

SELECT 'prod_' || entity AS table_name,
       source_id,
       source_object,
       'backfill' AS origin,
       CAST(count(*) FILTER (is_kept) AS INTEGER) AS filled_columns
FROM {{ backfilled_cells }}
SEMI JOIN spec_columns USING (entity)
GROUP BY entity, row_no, source_id, source_object
UNION ALL
SELECT 'prod_' || entity, source_id, source_object, 'load', CAST(count(*) AS INTEGER)
FROM {{ entity_extract }}
ANTI JOIN {{ live_rows }} USING (entity, source_id)
GROUP BY entity, source_id, source_object

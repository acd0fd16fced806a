SELECT entity, source_id, source_object, column_name, text_value, json_value
FROM {{ backfilled_cells }}
WHERE is_kept

-- Every live cell but the lineage, with what the hand-written design makes of it.
SELECT entity,
       row_no,
       source_id,
       source_object,
       column_name,
       column_type,
       live_value,
       CASE
           WHEN column_type NOT IN ('integer', 'json') THEN live_value
           WHEN column_type = 'integer' AND regexp_full_match(live_value, '\s*[+-]?[0-9]+\s*')
               THEN CAST(TRY_CAST(live_value AS INTEGER) AS VARCHAR)
       END AS text_value,
       IF(column_type = 'json', IF(live_type = 'json', live_value, CAST(to_json(live_value) AS VARCHAR)), NULL)
           AS json_value,
       coalesce(text_value, json_value) IS NOT NULL AS is_kept
FROM {{ live_cells }}
LEFT JOIN spec_columns USING (entity, column_name)
WHERE column_name NOT IN ('source_id', 'source_object')

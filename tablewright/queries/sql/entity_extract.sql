SELECT entity,
       id AS source_id,
       object_name AS source_object,
       column_name,
       cell_text AS text_value,
       cell_json AS json_value
FROM {{ design_cells }}
JOIN {{ waiting_rows }} USING (id)
WHERE NOT is_quarantined

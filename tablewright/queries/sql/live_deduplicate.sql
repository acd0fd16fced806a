SELECT entity,
       source_id,
       count(*) AS copies,
       count(DISTINCT cells) AS versions,
       CAST(max(list_count(json_extract_string(cells, '$.*'))) AS INTEGER) AS filled_columns
FROM {{ live_rows }}
WHERE source_id IS NOT NULL
GROUP BY entity, source_id

-- Every cell of the live tables as text, NULLs and lineage included.
SELECT entity,
       row_no,
       source_id,
       source_object,
       cell.key AS column_name,
       CASE
           WHEN column_name IN ('source_id', 'quantity', 'price_cents', 'age', 'rating') THEN 'integer'
           WHEN column_name IN ('items', 'tags') THEN 'json'
           ELSE 'text'
       END AS live_type,
       cell.value ->> '$' AS live_value
FROM (SELECT *, row_number() OVER () AS row_no FROM {{ live_rows }}), json_each(cells) AS cell

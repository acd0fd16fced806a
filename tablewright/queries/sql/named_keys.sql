-- The buffer with the keys that each payload has: an object's members, an array's strings, or a lone string.
SELECT *,
       CASE json_type(payload)
           WHEN 'OBJECT' THEN json_keys(payload)
           WHEN 'ARRAY' THEN [item ->> '$' FOR item IN json_extract(payload, '$[*]') IF json_type(item) = 'VARCHAR']
           WHEN 'VARCHAR' THEN [payload ->> '$']
           ELSE []
       END AS names
FROM {{ buffer_rows }}

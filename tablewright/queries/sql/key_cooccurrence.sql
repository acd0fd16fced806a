WITH fields AS (
    SELECT id, field_key, count(*) OVER (PARTITION BY field_key) AS key_rows FROM {{ waiting_fields }}
)
SELECT a.field_key AS key_a,
       b.field_key AS key_b,
       count(*) AS both_rows,
       a.key_rows AS a_rows,
       b.key_rows AS b_rows,
       count(*) / (a.key_rows + b.key_rows - count(*)) AS jaccard
FROM fields AS a
JOIN fields AS b USING (id)
WHERE a.field_key < b.field_key
GROUP BY a.field_key, b.field_key, a.key_rows, b.key_rows

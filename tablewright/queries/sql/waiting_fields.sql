-- The fields of the rows that no cycle has settled yet.
SELECT *
FROM {{ buffer_fields }}
WHERE status IN ('pending', 'processing')

-- The buffer rows that no cycle has settled yet.
SELECT *
FROM {{ buffer_rows }}
WHERE status IN ('pending', 'processing')

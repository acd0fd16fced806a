SELECT count(*) AS pending_count, 10 AS threshold, IF(count(*) < 10, 'buffered', 'ready') AS gate_status
FROM {{ waiting_rows }}
WHERE status = 'pending'

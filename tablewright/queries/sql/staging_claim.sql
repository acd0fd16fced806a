SELECT id, bucket, object_name, status = 'pending' AS newly_claimed, row_number() OVER (ORDER BY id) AS claim_no
FROM {{ waiting_rows }}

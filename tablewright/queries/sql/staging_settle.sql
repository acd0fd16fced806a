SELECT id,
       bucket,
       object_name,
       make_timestamp(epoch_us(received_at)) AS received_at,
       IF(id IN (SELECT staging_id FROM settle_marks WHERE mark = 'rejected'), 'rejected', status) AS status,
       raw_payload
FROM staging_raw
WHERE id NOT IN (SELECT staging_id FROM settle_marks WHERE mark = 'accepted')

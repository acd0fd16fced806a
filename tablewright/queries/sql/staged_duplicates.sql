SELECT id,
       bucket,
       object_name,
       min(id) OVER (PARTITION BY bucket, object_name) AS first_id,
       row_number() OVER (PARTITION BY bucket, object_name ORDER BY id) AS copy_no,
       IF(id > min(id) OVER (PARTITION BY bucket, object_name, raw_payload), 'repeat', 'new_version') AS copy_kind
FROM staging_raw
QUALIFY copy_no > 1

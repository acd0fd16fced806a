-- The buffer with each payload as JSON; NULL where it is missing or invalid.
SELECT *, TRY_CAST(raw_payload AS JSON) AS payload
FROM staging_raw

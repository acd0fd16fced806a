SELECT stem, field_key, count(*) AS key_rows, stem_rows, count(*) / stem_rows AS share
FROM (SELECT stem, stem_rows, unnest(keys) AS field_key FROM {{ stemmed_records }})
GROUP BY stem, field_key, stem_rows

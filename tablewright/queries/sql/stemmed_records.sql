-- The waiting rows that hold structured data, with the stem of their file name and the size of that family.
WITH named AS (
    SELECT id,
           json_keys(payload) AS keys,
           regexp_replace(string_split(object_name, '/')[-1], '\.[A-Za-z]+$', '') AS bare_name,
           ltrim(rtrim(bare_name, '0123456789 -_'), '._') AS family,
           translate(family, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS stem
    FROM {{ waiting_rows }}
)
SELECT id, keys, stem, count(*) OVER (PARTITION BY stem) AS stem_rows
FROM named
WHERE len(keys) > 0 AND NOT list_contains(keys, '_raw')

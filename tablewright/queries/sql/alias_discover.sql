WITH records AS MATERIALIZED (
    SELECT id, entity, count(*) OVER (PARTITION BY entity) AS total
    FROM {{ entity_discover }}
    WHERE entity IS NOT NULL
), holders AS (
    SELECT entity, total, field_key, list(id) AS ids
    FROM records
    JOIN {{ waiting_fields }} USING (id)
    GROUP BY entity, total, field_key
    HAVING count(*) * 20 >= total
), main_classes AS (
    SELECT entity, field_key, value_class
    FROM records
    JOIN {{ classified_values }} USING (id)
    GROUP BY entity, field_key, value_class
    QUALIFY row_number() OVER (PARTITION BY entity, field_key ORDER BY count(*) DESC, value_class) = 1
), keys AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(field_key, '[A-Za-z0-9]+')] AS words
    FROM holders
    JOIN main_classes USING (entity, field_key)
)
SELECT entity,
       a.field_key AS key_a,
       b.field_key AS key_b,
       value_class,
       len(list_intersect(a.ids, b.ids)) AS both_rows,
       (len(a.ids) + len(b.ids) - both_rows) / total AS coverage,
       value_class = 'email' OR list_has_any(a.words, b.words) AS should_merge
FROM keys AS a
JOIN keys AS b USING (entity, total, value_class)
WHERE key_a < key_b AND both_rows * 50 <= total AND (len(a.ids) + len(b.ids) - both_rows) * 20 >= total * 19

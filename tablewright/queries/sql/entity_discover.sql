WITH RECURSIVE cores AS (
    SELECT stem, stem_rows, list(field_key) FILTER (key_rows * 4 >= stem_rows) AS core
    FROM {{ stem_profile }}
    WHERE stem_rows >= 10
    GROUP BY stem, stem_rows
), links AS (
    SELECT a.stem AS other, b.stem AS next
    FROM cores AS a
    JOIN cores AS b ON 2 * len(list_intersect(a.core, b.core)) >= least(len(a.core), len(b.core))
), reach (stem, other) AS (
    SELECT stem, stem FROM cores
    UNION
    SELECT stem, next FROM reach JOIN links USING (other)
), entities AS (
    SELECT reach.stem, first(other ORDER BY stem_rows DESC, other) AS entity
    FROM reach
    JOIN cores ON cores.stem = reach.other
    GROUP BY reach.stem
)
SELECT id, stem, entity
FROM {{ stemmed_records }}
LEFT JOIN entities USING (stem)

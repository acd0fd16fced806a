"""DuckDB reference SQL used by the tests to validate query results."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS text_no
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), items AS (
    SELECT *, least(len(words), 10) AS width FROM texts WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, text_no, width, place, array_to_string(words[place : place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
          FROM (FROM items UNION ALL
                SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) FROM texts WHERE side = 'document'))
), occurrences AS (
    SELECT d.id, i.id AS item_id, i.text_no, d.width, d.place, d.place - i.place AS shift
    FROM windows d JOIN windows i USING (passage) WHERE d.side = 'document' AND i.side = 'item'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::varchar))) AS item_ids
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM occurrences) GROUP BY id
), runs AS (
    SELECT id, count(*) + width - 1 AS length
    FROM (SELECT *, place - row_number() OVER (PARTITION BY id, text_no, shift ORDER BY place) AS run FROM occurrences)
    GROUP BY id, text_no, shift, run, width
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
    coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN hits USING (id) LEFT JOIN (SELECT id, max(length) AS longest FROM runs GROUP BY id) USING (id)
WHERE side = 'document'
"""

WITH gate AS (
    SELECT *,
           CASE WHEN pending_count = 0 THEN 'no_rows' WHEN gate_status = 'ready' THEN 'complete' ELSE 'buffered' END
               AS cycle_status
    FROM {{ pending_gate }}
), claimed AS (
    SELECT * FROM {{ row_verdicts }} WHERE (SELECT cycle_status FROM gate) = 'complete'
), live AS (
    SELECT entity, source_id AS id FROM {{ live_rows }}
), arrivals AS (
    SELECT entity, id FROM {{ entity_route }} JOIN claimed USING (id) WHERE verdict = 'accepted'
), fates AS (
    SELECT entity, 'backfilled' AS fate FROM live
    UNION ALL
    SELECT entity, 'loaded' FROM arrivals ANTI JOIN live USING (entity, id)
    UNION ALL
    SELECT entity, 'conflict' FROM arrivals SEMI JOIN live USING (entity, id)
)
SELECT entity,
       count(*) FILTER (fate = 'backfilled') AS backfilled_rows,
       count(*) FILTER (fate = 'loaded') AS loaded_rows,
       count(*) FILTER (fate = 'conflict') AS conflict_rows,
       count(*) FILTER (fate <> 'conflict') AS total_rows,
       (SELECT count(*) FROM claimed) AS claimed_rows,
       (SELECT count(*) FROM claimed WHERE verdict = 'accepted') AS accepted_rows,
       (SELECT count(*) FROM claimed WHERE verdict = 'rejected') AS rejected_rows,
       (SELECT count(*) FROM staging_raw ANTI JOIN arrivals USING (id)) AS buffer_rows,
       (SELECT cycle_status FROM gate) AS cycle_status
FROM (VALUES ('orders'), ('users'), ('feedback')) AS entities (entity)
LEFT JOIN fates USING (entity)
GROUP BY entity

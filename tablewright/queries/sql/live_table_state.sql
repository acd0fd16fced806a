SELECT 'prod_' || entity AS table_name,
       entity,
       count(cells) AS row_count,
       CAST(sum(count(cells)) OVER () AS BIGINT) AS total_rows,
       IF(total_rows = 0, 'PROD_TABLES_EMPTY', 'PROD_HAS_DATA') AS live_state
FROM (VALUES ('orders'), ('users'), ('feedback')) AS entities (entity)
LEFT JOIN {{ live_rows }} USING (entity)
GROUP BY entity

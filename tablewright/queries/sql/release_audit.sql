SELECT entity,
       column_name,
       count(live_value) AS live_values,
       count(*) FILTER (is_kept) AS kept_values,
       live_values - kept_values AS lost_values,
       CASE
           WHEN lost_values = 0 THEN 'none'
           WHEN entity NOT IN (SELECT entity FROM spec_columns) THEN 'table_dropped'
           WHEN column_type IS NULL THEN 'column_dropped'
           ELSE 'type_narrowed'
       END AS cause,
       min(source_id) FILTER (live_value IS NOT NULL AND NOT is_kept) AS example_id
FROM {{ backfilled_cells }}
GROUP BY entity, column_name, column_type

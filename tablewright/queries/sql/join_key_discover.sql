WITH distinct_values AS (
    SELECT entity, column_name, live_value, count(*) OVER (PARTITION BY entity, column_name) AS size
    FROM {{ live_cells }}
    WHERE live_type = 'text' AND live_value <> ''
    GROUP BY entity, column_name, live_value
)
SELECT a.entity AS from_entity,
       a.column_name AS from_column,
       b.entity AS to_entity,
       b.column_name AS to_column,
       a.size AS from_values,
       b.size AS to_values,
       count(*) AS shared_values,
       count(*) / a.size AS containment
FROM distinct_values AS a
JOIN distinct_values AS b USING (live_value)
WHERE a.entity <> b.entity
GROUP BY a.entity, a.column_name, b.entity, b.column_name, a.size, b.size

WITH cells AS MATERIALIZED (
    SELECT * FROM {{ live_cells }} WHERE live_type <> 'json' AND live_value IS NOT NULL
), combinations AS (
    SELECT entity,
           a.column_name AS determinant,
           b.column_name AS dependent,
           a.live_value AS determinant_value,
           b.live_value AS dependent_value,
           count(*) AS n
    FROM cells AS a
    JOIN cells AS b USING (entity, row_no)
    WHERE a.column_name <> b.column_name
    GROUP BY ALL
), per_value AS (
    SELECT entity, determinant, dependent, determinant_value, sum(n) AS total, max(n) AS majority
    FROM combinations
    GROUP BY ALL
)
SELECT entity,
       determinant,
       dependent,
       CAST(sum(total) AS BIGINT) AS pair_rows,
       count(*) AS determinant_values,
       CAST(sum(total - majority) AS BIGINT) AS violating_rows,
       1 - violating_rows / pair_rows AS strength
FROM per_value
GROUP BY entity, determinant, dependent

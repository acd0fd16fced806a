SELECT field_key,
       value_class,
       count(*) AS value_count,
       count(*) / sum(count(*)) OVER (PARTITION BY field_key) AS share,
       row_number() OVER (PARTITION BY field_key ORDER BY count(*) DESC, value_class) = 1 AS is_main
FROM {{ classified_values }}
GROUP BY field_key, value_class

SELECT *, 'existing' AS origin
FROM prod_users
UNION ALL
SELECT *, 'inserted'
FROM {{ load_users }}
ANTI JOIN prod_users USING (email)
QUALIFY source_id = min(source_id) OVER (PARTITION BY email)

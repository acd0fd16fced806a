-- The rows of all live tables, each with its cells as one JSON object.
SELECT 'orders' AS entity, source_id, source_object, to_json(live) AS cells FROM prod_orders AS live
UNION ALL
SELECT 'users', source_id, source_object, to_json(live) FROM prod_users AS live
UNION ALL
SELECT 'feedback', source_id, source_object, to_json(live) FROM prod_feedback AS live

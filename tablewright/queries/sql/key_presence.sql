SELECT id,
       list_contains(names, 'email') AS has_email,
       list_has_any(names, ['item', 'items', 'customer_email', 'customer']) AS has_order_key,
       list_has_any(names, ['name', 'full_name', 'email', 'email_address', 'plan']) AS has_user_key,
       list_has_any(names, ['user', 'email', 'rating', 'score', 'comment', 'feedback']) AS has_feedback_key
FROM {{ named_keys }}

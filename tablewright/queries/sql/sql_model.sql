WITH waiting AS (
    SELECT payload ->> 'customer_email' AS address FROM {{ buffer_rows }} WHERE status = 'pending'
)
SELECT email,
       (SELECT count(*) FROM prod_orders WHERE customer_email = users.email) AS live_orders,
       (SELECT CAST(sum(price_cents) AS BIGINT) FROM prod_orders WHERE customer_email = users.email) AS order_cents,
       (SELECT avg(rating) FROM prod_feedback WHERE prod_feedback.email = users.email) AS mean_rating,
       (SELECT count(*) FROM waiting WHERE address = users.email) AS waiting_orders
FROM (SELECT DISTINCT email FROM prod_users WHERE email <> '') AS users

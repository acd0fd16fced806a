WITH addresses AS (
    SELECT id,
           payload ->> 'user' AS by_user,
           payload ->> 'email' AS by_email,
           payload ->> 'email_address' AS by_address
    FROM {{ buffer_rows }}
)
SELECT id,
       nullif(by_email, '') AS plain_email,
       coalesce(nullif(by_address, ''), plain_email) AS load_user_email,
       coalesce(plain_email, nullif(by_address, '')) AS model_user_email,
       coalesce(nullif(by_user, ''), plain_email) AS load_feedback_email,
       nullif(coalesce(by_user, by_email), '') AS model_feedback_email
FROM addresses
WHERE coalesce(by_user, by_email, by_address) IS NOT NULL

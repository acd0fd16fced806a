SELECT id AS source_id,
       object_name AS source_object,
       coalesce(nullif(payload ->> 'email_address', ''), nullif(payload ->> 'email', '')) AS email,
       payload ->> 'name' AS name,
       payload ->> 'full_name' AS full_name,
       payload ->> 'plan' AS plan,
       payload ->> 'signed_up' AS signed_up,
       payload ->> 'signup_date' AS signup_date,
       TRY_CAST(payload ->> 'age' AS INTEGER) AS age,
       payload ->> 'company' AS company,
       payload ->> 'referral_code' AS referral_code,
       CAST(payload -> 'tags' AS VARCHAR) AS tags
FROM {{ waiting_rows }}
WHERE email IS NOT NULL AND id NOT IN (SELECT id FROM {{ cast_check }} WHERE entity = 'users')

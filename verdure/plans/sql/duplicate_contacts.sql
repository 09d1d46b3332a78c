-- E-mails shared by several accounts once case and surrounding blanks are ignored.
WITH s_users AS (
  SELECT user_id, timezone('UTC', updated_at) AS updated_at_utc, address_id, last_name,
         timezone('UTC', created_at) AS created_at_utc, phone_number, total_orders, first_name, email,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1)
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_normalized, count(DISTINCT user_id) AS accounts,
       min(created_at_utc) AS first_created_at_utc
FROM s_users WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) > 1

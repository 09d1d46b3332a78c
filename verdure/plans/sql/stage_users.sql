-- Current customer accounts with UTC wall-clock times.
SELECT user_id, timezone('UTC', updated_at) AS updated_at_utc, address_id, last_name,
       timezone('UTC', created_at) AS created_at_utc, phone_number, total_orders, first_name, email,
       timezone('UTC', _fivetran_synced) AS date_load_utc
FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1

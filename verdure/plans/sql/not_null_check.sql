-- Rows of staged tables whose required column is NULL.
WITH s_addresses AS (
  SELECT address_id, zipcode, country, address, state, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _fivetran_synced DESC) = 1),
s_users AS (
  SELECT user_id, timezone('UTC', updated_at) AS updated_at_utc, address_id, last_name,
         timezone('UTC', created_at) AS created_at_utc, phone_number, total_orders, first_name, email,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1),
s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
s_items AS (
  SELECT order_id, product_id, quantity, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1),
s_products AS (
  SELECT product_id, CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS price_usd, name, inventory, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM products),
e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest)
SELECT 'stage_addresses' AS table_name, 'address_id' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM s_addresses WHERE address_id IS NULL
UNION ALL SELECT 'stage_addresses' AS table_name, 'zipcode' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM s_addresses WHERE zipcode IS NULL
UNION ALL SELECT 'stage_addresses' AS table_name, 'country' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM s_addresses WHERE country IS NULL
UNION ALL SELECT 'stage_addresses' AS table_name, 'address' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM s_addresses WHERE address IS NULL
UNION ALL SELECT 'stage_addresses' AS table_name, 'state' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM s_addresses WHERE state IS NULL
UNION ALL SELECT 'stage_addresses' AS table_name, 'date_load_utc' AS column_name, CAST(address_id AS VARCHAR) AS row_key FROM s_addresses WHERE date_load_utc IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE user_id IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'updated_at_utc' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE updated_at_utc IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'address_id' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE address_id IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'last_name' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE last_name IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'created_at_utc' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE created_at_utc IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'phone_number' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE phone_number IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'total_orders' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE total_orders IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'first_name' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE first_name IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'email' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE email IS NULL
UNION ALL SELECT 'stage_users' AS table_name, 'date_load_utc' AS column_name, CAST(user_id AS VARCHAR) AS row_key FROM s_users WHERE date_load_utc IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE order_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'shipping_service_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE shipping_service_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'shipping_cost_usd' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE shipping_cost_usd IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'address_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE address_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'created_at_utc' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE created_at_utc IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'promo_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE promo_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'estimated_delivery_at_utc' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE estimated_delivery_at_utc IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'item_order_cost_usd' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE item_order_cost_usd IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'user_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE user_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'total_order_cost_usd' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE total_order_cost_usd IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'tracking_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE tracking_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'status_order_id' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE status_order_id IS NULL
UNION ALL SELECT 'stage_orders' AS table_name, 'date_load_utc' AS column_name, CAST(order_id AS VARCHAR) AS row_key FROM s_orders WHERE date_load_utc IS NULL
UNION ALL SELECT 'stage_order_items' AS table_name, 'order_id' AS column_name, CAST(order_id || '|' || product_id AS VARCHAR) AS row_key FROM s_items WHERE order_id IS NULL
UNION ALL SELECT 'stage_order_items' AS table_name, 'product_id' AS column_name, CAST(order_id || '|' || product_id AS VARCHAR) AS row_key FROM s_items WHERE product_id IS NULL
UNION ALL SELECT 'stage_order_items' AS table_name, 'quantity' AS column_name, CAST(order_id || '|' || product_id AS VARCHAR) AS row_key FROM s_items WHERE quantity IS NULL
UNION ALL SELECT 'stage_order_items' AS table_name, 'date_load_utc' AS column_name, CAST(order_id || '|' || product_id AS VARCHAR) AS row_key FROM s_items WHERE date_load_utc IS NULL
UNION ALL SELECT 'stage_products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM s_products WHERE product_id IS NULL
UNION ALL SELECT 'stage_products' AS table_name, 'price_usd' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM s_products WHERE price_usd IS NULL
UNION ALL SELECT 'stage_products' AS table_name, 'name' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM s_products WHERE name IS NULL
UNION ALL SELECT 'stage_products' AS table_name, 'inventory' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM s_products WHERE inventory IS NULL
UNION ALL SELECT 'stage_products' AS table_name, 'date_load_utc' AS column_name, CAST(product_id AS VARCHAR) AS row_key FROM s_products WHERE date_load_utc IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'event_id' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE event_id IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'page_url' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE page_url IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'event_type' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE event_type IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'user_id' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE user_id IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'session_id' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE session_id IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'created_at_utc' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE created_at_utc IS NULL
UNION ALL SELECT 'stage_events' AS table_name, 'date_load_utc' AS column_name, CAST(event_id AS VARCHAR) AS row_key FROM s_events WHERE date_load_utc IS NULL

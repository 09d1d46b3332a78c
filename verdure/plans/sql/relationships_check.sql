-- Foreign-key values of staged tables with no parent row.
WITH s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
s_users AS (
  SELECT user_id, timezone('UTC', updated_at) AS updated_at_utc, address_id, last_name,
         timezone('UTC', created_at) AS created_at_utc, phone_number, total_orders, first_name, email,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1),
s_addresses AS (
  SELECT address_id, zipcode, country, address, state, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _fivetran_synced DESC) = 1),
s_promos AS (
  SELECT md5(coalesce(CAST(promo_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS promo_id, promo_id AS promo_name, CAST(discount AS DECIMAL(18,2)) AS discount_usd, status
  FROM promos
  UNION ALL SELECT md5('No Promo'), 'No Promo', CAST(0 AS DECIMAL(18,2)), 'active'),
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
  FROM e_latest),
s_budget AS (
  SELECT md5(CAST(_row AS VARCHAR)) AS product_budget_id, product_id, quantity, month,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM budget QUALIFY row_number() OVER (PARTITION BY _row ORDER BY _fivetran_synced DESC) = 1),
st_lookup AS (SELECT DISTINCT md5(coalesce(status, '_dbt_utils_surrogate_key_null_')) AS status_order_id FROM shop_orders),
sv_lookup AS (SELECT DISTINCT md5(coalesce(shipping_service, '_dbt_utils_surrogate_key_null_')) AS shipping_service_id FROM shop_orders)
SELECT 'stage_orders' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM s_users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'stage_orders' AS table_name, 'address_id' AS column_name, CAST(address_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_orders WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM s_addresses WHERE address_id IS NOT NULL) GROUP BY address_id
UNION ALL SELECT 'stage_orders' AS table_name, 'promo_id' AS column_name, CAST(promo_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_orders WHERE promo_id IS NOT NULL AND promo_id NOT IN (SELECT promo_id FROM s_promos WHERE promo_id IS NOT NULL) GROUP BY promo_id
UNION ALL SELECT 'stage_orders' AS table_name, 'status_order_id' AS column_name, CAST(status_order_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_orders WHERE status_order_id IS NOT NULL AND status_order_id NOT IN (SELECT status_order_id FROM st_lookup WHERE status_order_id IS NOT NULL) GROUP BY status_order_id
UNION ALL SELECT 'stage_orders' AS table_name, 'shipping_service_id' AS column_name, CAST(shipping_service_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_orders WHERE shipping_service_id IS NOT NULL AND shipping_service_id NOT IN (SELECT shipping_service_id FROM sv_lookup WHERE shipping_service_id IS NOT NULL) GROUP BY shipping_service_id
UNION ALL SELECT 'stage_order_items' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM s_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'stage_order_items' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM s_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'stage_events' AS table_name, 'user_id' AS column_name, CAST(user_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM s_users WHERE user_id IS NOT NULL) GROUP BY user_id
UNION ALL SELECT 'stage_events' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_events WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM s_products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'stage_events' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_events WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM s_orders WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL SELECT 'stage_users' AS table_name, 'address_id' AS column_name, CAST(address_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_users WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM s_addresses WHERE address_id IS NOT NULL) GROUP BY address_id
UNION ALL SELECT 'stage_budget' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n_rows FROM s_budget WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM s_products WHERE product_id IS NOT NULL) GROUP BY product_id

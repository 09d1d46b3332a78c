-- Customer totals with products bought and different products bought.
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
s_promos AS (
  SELECT md5(coalesce(CAST(promo_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS promo_id, promo_id AS promo_name, CAST(discount AS DECIMAL(18,2)) AS discount_usd, status
  FROM promos
  UNION ALL SELECT md5('No Promo'), 'No Promo', CAST(0 AS DECIMAL(18,2)), 'active'),
per_user AS (
  SELECT o.user_id, count(*) AS n, sum(o.total_order_cost_usd) AS e, sum(o.shipping_cost_usd) AS s, sum(p.discount_usd) AS d
  FROM s_orders o JOIN s_promos p ON p.promo_id = o.promo_id GROUP BY o.user_id),
totals AS (
  SELECT u.user_id, u.first_name, u.last_name, u.phone_number, u.email, pu.n AS total_orders_by_user,
         CAST(pu.e AS DECIMAL(18,2)) AS user_total_expenditure_usd, CAST(pu.s AS DECIMAL(18,2)) AS user_total_shipping_cost_usd,
         CAST(pu.d AS DECIMAL(18,2)) AS user_total_discount_usd
  FROM per_user pu JOIN s_users u ON u.user_id = pu.user_id),
e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
s_products AS (
  SELECT product_id, CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS price_usd, name, inventory, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM products),
s_items AS (
  SELECT order_id, product_id, quantity, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1),
s_addresses AS (
  SELECT address_id, zipcode, country, address, state, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _fivetran_synced DESC) = 1),
units AS (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS u FROM s_items GROUP BY order_id),
shipping AS (
  SELECT md5(o.order_id || '-' || o.tracking_id) AS shipping_id, o.order_id, o.tracking_id,
         units.u AS total_products_per_order, o.shipping_service_id, o.shipping_cost_usd AS total_shipping_cost_usd,
         CASE WHEN units.u IS NULL OR units.u = 0 THEN NULL
              ELSE CAST(CAST((sign((CAST(o.shipping_cost_usd * 100 AS BIGINT)) * (units.u)) * ((2 * abs(CAST(o.shipping_cost_usd * 100 AS BIGINT)) + abs(units.u)) // (2 * abs(units.u)))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         END AS shipping_cost_per_item_usd,
         o.status_order_id, o.estimated_delivery_at_utc, o.delivered_at_utc,
         a.country AS shipped_country, a.state AS shipped_state, a.zipcode AS shipped_zipcode,
         a.address AS shipped_address, o.date_load_utc AS order_data_load_utc
  FROM s_orders o JOIN units ON units.order_id = o.order_id JOIN s_addresses a ON a.address_id = o.address_id),
cart AS (
  SELECT event_id, session_id, user_id, product_id FROM s_events
  WHERE event_type IN ('add_to_cart', 'checkout') AND product_id IS NOT NULL AND order_id IS NULL),
so AS (SELECT DISTINCT session_id, order_id FROM s_events WHERE order_id IS NOT NULL),
fact AS (
  SELECT c.event_id, c.product_id, so.order_id, o.created_at_utc, c.user_id, o.address_id, o.promo_id,
         p.price_usd, sh.shipping_cost_per_item_usd AS shipping_cost_usd, o.shipping_service_id, o.status_order_id,
         o.estimated_delivery_at_utc, o.delivered_at_utc,
         CAST(date_diff('day', CAST(o.created_at_utc AS DATE), CAST(o.delivered_at_utc AS DATE)) AS INTEGER) AS days_to_deliver
  FROM cart c JOIN so ON so.session_id = c.session_id JOIN s_orders o ON o.order_id = so.order_id
  JOIN s_products p ON p.product_id = c.product_id JOIN shipping sh ON sh.order_id = so.order_id),
bought AS (SELECT user_id, count(*) AS b, count(DISTINCT product_id) AS db FROM fact GROUP BY user_id)
SELECT t.*, bought.b AS user_total_products_bought, bought.db AS user_diff_products_bought
FROM totals t JOIN bought ON bought.user_id = t.user_id

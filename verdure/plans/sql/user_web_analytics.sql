-- Per customer: sessions, rates and spend per session, rounded half up with integer arithmetic.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
counts AS (
  SELECT user_id,
         CAST(sum(CASE WHEN event_type = 'page_view' THEN 1 END) AS BIGINT) AS page_view_amount,
         CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN 1 END) AS BIGINT) AS add_to_cart_amount,
         CAST(sum(CASE WHEN event_type = 'checkout' THEN 1 END) AS BIGINT) AS checkout_amount,
         CAST(sum(CASE WHEN event_type = 'package_shipped' THEN 1 END) AS BIGINT) AS package_shipped_amount
  FROM s_events GROUP BY user_id),
s_orders AS (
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
sess AS (SELECT user_id, count(DISTINCT session_id) AS n FROM s_events GROUP BY user_id)
SELECT sess.user_id, sess.n AS total_user_sessions,
       CAST(CAST((sign((c.checkout_amount * 10000) * (nullif(sess.n, 0))) * ((2 * abs(c.checkout_amount * 10000) + abs(nullif(sess.n, 0))) // (2 * abs(nullif(sess.n, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS perc_session_with_purchases,
       CAST(CAST((sign((c.page_view_amount * 100) * (nullif(sess.n, 0))) * ((2 * abs(c.page_view_amount * 100) + abs(nullif(sess.n, 0))) // (2 * abs(nullif(sess.n, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS mean_products_viewed_per_session,
       CAST(CAST((sign((c.add_to_cart_amount * 10000) * (nullif(c.page_view_amount, 0))) * ((2 * abs(c.add_to_cart_amount * 10000) + abs(nullif(c.page_view_amount, 0))) // (2 * abs(nullif(c.page_view_amount, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS perc_products_purchased_after_visit,
       CAST(CAST((sign((CAST(t.user_total_expenditure_usd * 100 AS BIGINT)) * (nullif(sess.n, 0))) * ((2 * abs(CAST(t.user_total_expenditure_usd * 100 AS BIGINT)) + abs(nullif(sess.n, 0))) // (2 * abs(nullif(sess.n, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS mean_expenditure_per_session_usd
FROM sess JOIN counts c ON c.user_id = sess.user_id JOIN totals t ON t.user_id = sess.user_id

-- Per product and month: budget against all-time units, with sales and shipping of the month.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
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
s_budget AS (
  SELECT md5(CAST(_row AS VARCHAR)) AS product_budget_id, product_id, quantity, month,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM budget QUALIFY row_number() OVER (PARTITION BY _row ORDER BY _fivetran_synced DESC) = 1),
in_cal AS (
  SELECT order_id, CAST(month(created_at_utc) AS INTEGER) AS order_month, CAST(year(created_at_utc) AS INTEGER) AS order_year
  FROM s_orders
  WHERE date_trunc('month', created_at_utc) >= DATE '2000-01-01'
    AND date_trunc('month', created_at_utc) <= date_trunc('month', current_date)),
lines AS (SELECT i.order_id, i.product_id, i.quantity, c.order_month, c.order_year FROM s_items i JOIN in_cal c ON c.order_id = i.order_id),
all_time AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS tq, count(*) AS tn FROM s_items GROUP BY product_id),
monthly AS (SELECT product_id, order_month, CAST(sum(quantity) AS BIGINT) AS mq, count(*) AS mn FROM lines GROUP BY product_id, order_month),
demand AS (
  SELECT l.order_id, l.product_id, p.name AS product_name, l.order_month, l.order_year, l.quantity,
         a.tq AS total_quantity_ordered, m.mq AS total_quantity_in_month, m.mn AS orders_with_product_in_month,
         a.tn AS total_orders_with_product, b.quantity AS product_budget_for_month
  FROM lines l JOIN s_products p ON p.product_id = l.product_id
  JOIN s_budget b ON b.product_id = l.product_id AND year(b.month) = l.order_year AND month(b.month) = l.order_month
  JOIN monthly m ON m.product_id = l.product_id AND m.order_month = l.order_month
  JOIN all_time a ON a.product_id = l.product_id),
sales AS (SELECT product_id, CAST(year(created_at_utc) AS INTEGER) AS year, CAST(month(created_at_utc) AS INTEGER) AS month,
                 sum(price_usd) AS s, sum(shipping_cost_usd) AS sh FROM fact GROUP BY ALL),
d AS (SELECT DISTINCT product_id, product_name, order_year AS year, order_month AS month,
             product_budget_for_month AS budget, total_quantity_ordered AS total_units_sold FROM demand)
SELECT d.product_id, d.product_name, d.year, d.month, d.budget, d.total_units_sold,
       coalesce(d.total_units_sold > d.budget, false) AS over_budget,
       CAST(sales.s AS DECIMAL(18,2)) AS total_sales_product_month_usd,
       CAST(sales.sh AS DECIMAL(18,2)) AS total_shipping_cost_product_month_usd
FROM d JOIN sales ON sales.product_id = d.product_id AND sales.year = d.year AND sales.month = d.month

-- Order lines with all-time and month-number demand and the month's budget.
WITH s_items AS (
  SELECT order_id, product_id, quantity, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1),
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
  JOIN all_time a ON a.product_id = l.product_id)
SELECT * FROM demand

-- Stock on hand against the last three order months' units, per product.
WITH s_products AS (
  SELECT product_id, CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS price_usd, name, inventory, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM products),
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
last AS (SELECT max(date_trunc('month', created_at_utc)) AS m FROM s_orders),
recent AS (SELECT order_id FROM s_orders, last WHERE date_trunc('month', created_at_utc) > m - INTERVAL 3 MONTH),
u AS (SELECT product_id, sum(quantity) AS units FROM s_items WHERE order_id IN (SELECT order_id FROM recent) GROUP BY product_id),
j AS (SELECT p.product_id, p.name, p.inventory, CAST(coalesce(u.units, 0) AS BIGINT) AS recent_units FROM s_products p LEFT JOIN u ON u.product_id = p.product_id)
SELECT product_id, name, inventory, recent_units,
       CAST(CAST((sign((recent_units * 100) * (nullif(3, 0))) * ((2 * abs(recent_units * 100) + abs(nullif(3, 0))) // (2 * abs(nullif(3, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_monthly_units,
       CASE WHEN recent_units > 0 THEN CAST(CAST((sign((inventory * 3 * 100) * (nullif(recent_units, 0))) * ((2 * abs(inventory * 3 * 100) + abs(nullif(recent_units, 0))) // (2 * abs(nullif(recent_units, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS months_of_cover
FROM j

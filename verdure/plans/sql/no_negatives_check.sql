-- Rows whose count or money column is below zero.
WITH s_products AS (
  SELECT product_id, CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS price_usd, name, inventory, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM products),
s_items AS (
  SELECT order_id, product_id, quantity, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1),
s_budget AS (
  SELECT md5(CAST(_row AS VARCHAR)) AS product_budget_id, product_id, quantity, month,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM budget QUALIFY row_number() OVER (PARTITION BY _row ORDER BY _fivetran_synced DESC) = 1),
s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1)
SELECT 'stage_products' AS table_name, 'price_usd' AS column_name, CAST(product_id AS VARCHAR) AS row_key, CAST(price_usd AS DOUBLE) AS value FROM s_products WHERE price_usd < 0
UNION ALL SELECT 'stage_products' AS table_name, 'inventory' AS column_name, CAST(product_id AS VARCHAR) AS row_key, CAST(inventory AS DOUBLE) AS value FROM s_products WHERE inventory < 0
UNION ALL SELECT 'stage_order_items' AS table_name, 'quantity' AS column_name, CAST(order_id || '|' || product_id AS VARCHAR) AS row_key, CAST(quantity AS DOUBLE) AS value FROM s_items WHERE quantity < 0
UNION ALL SELECT 'stage_budget' AS table_name, 'quantity' AS column_name, CAST(product_budget_id AS VARCHAR) AS row_key, CAST(quantity AS DOUBLE) AS value FROM s_budget WHERE quantity < 0
UNION ALL SELECT 'stage_orders' AS table_name, 'shipping_cost_usd' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(shipping_cost_usd AS DOUBLE) AS value FROM s_orders WHERE shipping_cost_usd < 0
UNION ALL SELECT 'stage_orders' AS table_name, 'item_order_cost_usd' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(item_order_cost_usd AS DOUBLE) AS value FROM s_orders WHERE item_order_cost_usd < 0
UNION ALL SELECT 'stage_orders' AS table_name, 'total_order_cost_usd' AS column_name, CAST(order_id AS VARCHAR) AS row_key, CAST(total_order_cost_usd AS DOUBLE) AS value FROM s_orders WHERE total_order_cost_usd < 0

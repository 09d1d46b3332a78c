-- First and last order, orders, revenue and mean days between orders per customer.
WITH s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1)
SELECT user_id, min(created_at_utc) AS first_order_at_utc, max(created_at_utc) AS last_order_at_utc, count(*) AS orders,
       CAST(sum(total_order_cost_usd) AS DECIMAL(18,2)) AS revenue_usd,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(created_at_utc)) - epoch_us(min(created_at_utc))) / 86400000000 / (count(*) - 1) END AS avg_days_between_orders
FROM s_orders GROUP BY user_id

-- Delivered orders, mean days and late share per service name and month.
WITH s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
s_lookup AS (SELECT DISTINCT md5(coalesce(shipping_service, '_dbt_utils_surrogate_key_null_')) AS shipping_service_id,
       CASE WHEN shipping_service = '' THEN 'Not Shipped' ELSE shipping_service END AS shipping_service_name FROM shop_orders)
SELECT l.shipping_service_name, CAST(date_trunc('month', o.created_at_utc) AS DATE) AS month, count(*) AS delivered_orders,
       avg(date_diff('day', CAST(o.created_at_utc AS DATE), CAST(o.delivered_at_utc AS DATE))) AS avg_days_to_deliver,
       avg(CASE WHEN o.delivered_at_utc > o.estimated_delivery_at_utc THEN 1.0 ELSE 0.0 END) AS late_share
FROM s_orders o JOIN s_lookup l ON l.shipping_service_id = o.shipping_service_id
WHERE o.delivered_at_utc IS NOT NULL GROUP BY ALL

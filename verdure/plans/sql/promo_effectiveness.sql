-- Orders, revenue, discount and average order value per promotion.
WITH s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
s_promos AS (
  SELECT md5(coalesce(CAST(promo_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS promo_id, promo_id AS promo_name, CAST(discount AS DECIMAL(18,2)) AS discount_usd, status
  FROM promos
  UNION ALL SELECT md5('No Promo'), 'No Promo', CAST(0 AS DECIMAL(18,2)), 'active'),
pp AS (SELECT promo_id, count(*) AS orders, sum(total_order_cost_usd) AS revenue FROM s_orders GROUP BY promo_id)
SELECT p.promo_id, p.promo_name, p.status, pp.orders, CAST(pp.revenue AS DECIMAL(18,2)) AS revenue_usd,
       CAST(p.discount_usd * pp.orders AS DECIMAL(18,2)) AS discount_usd,
       CAST(CAST((sign((CAST(pp.revenue * 100 AS BIGINT)) * (nullif(pp.orders, 0))) * ((2 * abs(CAST(pp.revenue * 100 AS BIGINT)) + abs(nullif(pp.orders, 0))) // (2 * abs(nullif(pp.orders, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_order_value_usd
FROM pp JOIN s_promos p ON p.promo_id = pp.promo_id

-- Customer cohorts by first order month and their active users per later month.
WITH s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at_utc) AS DATE) AS m FROM s_orders),
co AS (SELECT user_id, min(m) AS cohort_month FROM um GROUP BY user_id),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)
SELECT co.cohort_month, CAST(date_diff('month', co.cohort_month, um.m) AS INTEGER) AS months_since, sz.cohort_size,
       count(*) AS active_users
FROM um JOIN co USING (user_id) JOIN sz ON sz.cohort_month = co.cohort_month
GROUP BY ALL

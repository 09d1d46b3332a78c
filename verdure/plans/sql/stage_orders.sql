-- Current orders with hashed keys, money rounded half up to cents from its decimal text, UTC times.
SELECT order_id,
       md5(coalesce(shipping_service, '_dbt_utils_surrogate_key_null_')) AS shipping_service_id,
       CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
       address_id,
       timezone('UTC', created_at) AS created_at_utc,
       CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
       timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc,
       CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
       user_id,
       CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd,
       timezone('UTC', delivered_at) AS delivered_at_utc,
       md5(coalesce(tracking_id, '_dbt_utils_surrogate_key_null_')) AS tracking_id,
       md5(coalesce(status, '_dbt_utils_surrogate_key_null_')) AS status_order_id,
       timezone('UTC', _fivetran_synced) AS date_load_utc
FROM shop_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1

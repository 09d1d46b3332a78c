-- Shipping cost per unit by service name and destination state.
WITH s_orders AS (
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
s_lookup AS (SELECT DISTINCT md5(coalesce(shipping_service, '_dbt_utils_surrogate_key_null_')) AS shipping_service_id,
       CASE WHEN shipping_service = '' THEN 'Not Shipped' ELSE shipping_service END AS shipping_service_name FROM shop_orders),
g AS (SELECT l.shipping_service_name, s.shipped_state, count(*) AS orders, CAST(sum(s.total_products_per_order) AS BIGINT) AS units,
             sum(s.total_shipping_cost_usd) AS ship
      FROM shipping s JOIN s_lookup l ON l.shipping_service_id = s.shipping_service_id
      WHERE s.shipping_cost_per_item_usd IS NOT NULL GROUP BY ALL)
SELECT shipping_service_name, shipped_state, orders, units, CAST(ship AS DECIMAL(18,2)) AS total_shipping_usd,
       CAST(CAST((sign((CAST(ship * 100 AS BIGINT)) * (nullif(units, 0))) * ((2 * abs(CAST(ship * 100 AS BIGINT)) + abs(nullif(units, 0))) // (2 * abs(nullif(units, 0))))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS cost_per_unit_usd
FROM g

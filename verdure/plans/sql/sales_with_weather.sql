-- Daily orders and revenue per known state next to that day's weather.
WITH s_orders AS (
  SELECT order_id, md5(coalesce(CAST(shipping_service AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS shipping_service_id, CAST(CAST(CAST(shipping_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS shipping_cost_usd,
         address_id, timezone('UTC', created_at) AS created_at_utc,
         CASE WHEN promo_id IS NULL THEN md5('No Promo') ELSE md5(promo_id) END AS promo_id,
         timezone('UTC', estimated_delivery_at) AS estimated_delivery_at_utc, CAST(CAST(CAST(order_cost AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS item_order_cost_usd,
         user_id, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS total_order_cost_usd, timezone('UTC', delivered_at) AS delivered_at_utc,
         md5(coalesce(CAST(tracking_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS tracking_id, md5(coalesce(CAST(status AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS status_order_id,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
s_addresses AS (
  SELECT address_id, zipcode, country, address, state, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _fivetran_synced DESC) = 1),
v AS (SELECT request_id, city, state, fetched_at, payload FROM weather_responses WHERE json_valid(payload)),
d AS (SELECT request_id, city, state, fetched_at, CAST(payload ->> '$.latitude' AS DOUBLE) AS latitude,
             CAST(payload ->> '$.longitude' AS DOUBLE) AS longitude, unnest(CAST(payload -> '$.days' AS JSON[])) AS day_doc FROM v),
f AS (SELECT request_id, city, state, fetched_at, latitude, longitude, CAST(day_doc ->> '$.datetime' AS DATE) AS day,
             CAST(day_doc ->> '$.temp' AS DOUBLE) AS temp, CAST(day_doc ->> '$.tempmin' AS DOUBLE) AS tempmin,
             CAST(day_doc ->> '$.tempmax' AS DOUBLE) AS tempmax, CAST(day_doc ->> '$.humidity' AS DOUBLE) AS humidity,
             CAST(day_doc ->> '$.precip' AS DOUBLE) AS precip, day_doc ->> '$.conditions' AS conditions FROM d),
wd AS (SELECT city, state, day, latitude, longitude, temp, tempmin, tempmax, humidity, precip, conditions, request_id FROM f
       QUALIFY row_number() OVER (PARTITION BY city, state, day ORDER BY fetched_at DESC, request_id DESC) = 1),
sales AS (SELECT a.state, CAST(o.created_at_utc AS DATE) AS day, count(*) AS orders, CAST(sum(o.total_order_cost_usd) AS DECIMAL(18,2)) AS revenue_usd
          FROM s_orders o JOIN s_addresses a ON a.address_id = o.address_id WHERE a.state IS NOT NULL GROUP BY ALL),
w AS (SELECT state, day, avg(temp) AS avg_temp, avg(precip) AS avg_precip, count(*) AS weather_cities FROM wd GROUP BY ALL)
SELECT sales.state, sales.day, sales.orders, sales.revenue_usd, w.avg_temp, w.avg_precip, coalesce(w.weather_cities, 0) AS weather_cities
FROM sales LEFT JOIN w ON w.state = sales.state AND w.day = sales.day

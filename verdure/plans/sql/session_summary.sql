-- Per session and known user: bounds over the whole session, minute boundaries crossed, counts by type.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
s_users AS (
  SELECT user_id, timezone('UTC', updated_at) AS updated_at_utc, address_id, last_name,
         timezone('UTC', created_at) AS created_at_utc, phone_number, total_orders, first_name, email,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1),
bounds AS (SELECT session_id, min(created_at_utc) AS f, max(created_at_utc) AS l FROM s_events GROUP BY session_id),
pc AS (SELECT session_id, user_id,
              count(*) FILTER (WHERE event_type = 'page_view') AS pv, count(*) FILTER (WHERE event_type = 'add_to_cart') AS ac,
              count(*) FILTER (WHERE event_type = 'checkout') AS co, count(*) FILTER (WHERE event_type = 'package_shipped') AS ps
       FROM s_events GROUP BY session_id, user_id)
SELECT pc.session_id, pc.user_id, u.first_name, u.email, b.f AS first_event_time_utc, b.l AS last_event_time_utc,
       CAST(epoch_us(b.l) // 60000000 - epoch_us(b.f) // 60000000 AS BIGINT) AS session_length_minutes,
       pc.pv AS page_view_events, pc.ac AS add_to_cart_events, pc.co AS checkout_events, pc.ps AS package_shipped_events
FROM pc JOIN s_users u ON u.user_id = pc.user_id JOIN bounds b ON b.session_id = pc.session_id

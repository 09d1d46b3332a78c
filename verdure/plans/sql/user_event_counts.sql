-- Per user, events of each accepted type; zero is NULL.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
counts AS (
  SELECT user_id,
         CAST(sum(CASE WHEN event_type = 'page_view' THEN 1 END) AS BIGINT) AS page_view_amount,
         CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN 1 END) AS BIGINT) AS add_to_cart_amount,
         CAST(sum(CASE WHEN event_type = 'checkout' THEN 1 END) AS BIGINT) AS checkout_amount,
         CAST(sum(CASE WHEN event_type = 'package_shipped' THEN 1 END) AS BIGINT) AS package_shipped_amount
  FROM s_events GROUP BY user_id)
SELECT * FROM counts

-- Cart and checkout actions numbered per session by time, then event id.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest)
SELECT session_id, event_id, event_type, product_id, order_id, created_at_utc,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY created_at_utc, event_id) AS INTEGER) AS action_number
FROM s_events WHERE event_type IN ('add_to_cart', 'checkout')

-- Cart adds counted against every checkout order of their session.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
so AS (SELECT DISTINCT session_id, order_id FROM s_events WHERE event_type = 'checkout' AND order_id IS NOT NULL)
SELECT so.order_id, e.product_id, count(*) AS quantity
FROM s_events e JOIN so ON so.session_id = e.session_id
WHERE e.event_type = 'add_to_cart' AND e.product_id IS NOT NULL GROUP BY ALL

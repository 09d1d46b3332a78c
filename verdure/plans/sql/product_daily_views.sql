-- Views, viewing sessions and cart adds per product and day.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest)
SELECT product_id, CAST(created_at_utc AS DATE) AS day, count(*) FILTER (WHERE event_type = 'page_view') AS views,
       count(DISTINCT session_id) FILTER (WHERE event_type = 'page_view') AS viewing_sessions,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds
FROM s_events WHERE product_id IS NOT NULL AND event_type IN ('page_view', 'add_to_cart') GROUP BY ALL

-- Sessions per day of their first event, with view, cart and checkout counts.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
f AS (SELECT session_id, CAST(min(created_at_utc) AS DATE) AS day, bool_or(event_type = 'page_view') AS v,
             bool_or(event_type = 'add_to_cart') AS c, bool_or(event_type = 'checkout') AS k FROM s_events GROUP BY session_id)
SELECT day, count(*) AS sessions, count(*) FILTER (WHERE v) AS with_view, count(*) FILTER (WHERE c) AS with_cart,
       count(*) FILTER (WHERE k) AS with_checkout
FROM f GROUP BY day

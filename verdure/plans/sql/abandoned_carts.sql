-- Sessions with cart adds and no checkout.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
ab AS (SELECT session_id FROM s_events GROUP BY session_id
       HAVING bool_or(event_type = 'add_to_cart') AND NOT bool_or(event_type = 'checkout'))
SELECT session_id, user_id, count(*) AS cart_events, count(DISTINCT product_id) AS distinct_products,
       max(created_at_utc) AS last_cart_at_utc
FROM s_events WHERE event_type = 'add_to_cart' AND session_id IN (SELECT session_id FROM ab)
GROUP BY session_id, user_id

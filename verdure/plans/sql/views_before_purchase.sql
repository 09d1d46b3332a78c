-- Per order line, the views of its product by the same user before the order was created.
WITH o AS (SELECT order_id, user_id, timezone('UTC', created_at) AS at FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
l AS (SELECT DISTINCT i.order_id, i.product_id, o.user_id, o.at FROM order_items i JOIN o ON o.order_id = i.order_id),
v AS (SELECT DISTINCT event_id, user_id, product_id, session_id, timezone('UTC', timezone('America/Los_Angeles', created_at)) AS at FROM web_events WHERE event_type = 'page_view')
SELECT l.order_id, l.product_id, count(v.event_id) AS views, count(DISTINCT v.session_id) AS view_sessions, min(v.at) AS first_view_utc, max(v.at) AS last_view_utc,
       CAST(date_diff('day', min(v.at), any_value(l.at)) AS INTEGER) AS days_from_first_view
FROM l LEFT JOIN v ON v.user_id = l.user_id AND v.product_id = l.product_id AND v.at < l.at
GROUP BY l.order_id, l.product_id

-- Monthly figures of orders, budget and sessions; each figure is counted by itself.
WITH o AS (SELECT order_id, user_id, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS usd
           FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
i AS (SELECT order_id, quantity FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1),
e AS (SELECT session_id, event_type, CAST(date_trunc('month', timezone('UTC', timezone('America/Los_Angeles', created_at))) AS DATE) AS month FROM web_events),
b AS (SELECT CAST(date_trunc('month', month) AS DATE) AS month, quantity FROM budget QUALIFY row_number() OVER (PARTITION BY _row ORDER BY _fivetran_synced DESC) = 1),
m AS (SELECT month FROM o UNION SELECT month FROM e UNION SELECT month FROM b)
SELECT month, (SELECT count(*) FROM o WHERE o.month = m.month) AS orders,
       CAST((SELECT coalesce(sum(usd), 0) FROM o WHERE o.month = m.month) AS DECIMAL(18,2)) AS revenue_usd,
       CAST((SELECT coalesce(sum(quantity), 0) FROM i JOIN o USING (order_id) WHERE o.month = m.month) AS BIGINT) AS units,
       CAST((SELECT coalesce(sum(quantity), 0) FROM b WHERE b.month = m.month) AS BIGINT) AS budget_units,
       (SELECT count(DISTINCT user_id) FROM o WHERE o.month = m.month) AS buyers,
       (SELECT count(*) FROM (SELECT min(month) AS f FROM o GROUP BY user_id) WHERE f = m.month) AS new_buyers,
       (SELECT count(DISTINCT session_id) FROM e WHERE e.month = m.month) AS sessions,
       (SELECT count(DISTINCT session_id) FROM e WHERE e.month = m.month AND event_type = 'checkout') AS buying_sessions
FROM m

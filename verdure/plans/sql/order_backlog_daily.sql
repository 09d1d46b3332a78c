-- Every order's state at the end of every day, counted by status.
WITH r AS (SELECT *, CAST(timezone('UTC', _fivetran_synced) AS DATE) AS landed, CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS usd FROM shop_orders),
s AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id, landed ORDER BY _fivetran_synced DESC) = 1),
v AS (SELECT order_id, status, usd, landed, lead(landed) OVER w AS until, lag(status) OVER w AS before FROM s WINDOW w AS (PARTITION BY order_id ORDER BY landed)),
d AS (SELECT CAST(unnest(generate_series(min(landed), max(landed), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
g AS (SELECT day, status FROM d CROSS JOIN (SELECT DISTINCT status FROM r))
SELECT g.day, g.status, count(order_id) AS orders, count(*) FILTER (order_id IS NOT NULL AND landed = g.day AND before IS DISTINCT FROM g.status) AS entered,
       CAST(coalesce(sum(usd), 0) AS DECIMAL(28,2)) AS value_usd
FROM g LEFT JOIN v ON v.status = g.status AND v.landed <= g.day AND (v.until IS NULL OR g.day < v.until)
GROUP BY g.day, g.status

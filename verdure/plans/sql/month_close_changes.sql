-- Each month's orders as known when it ended and as known now.
WITH r AS (SELECT *, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, timezone('UTC', _fivetran_synced) AS loaded,
                  CAST(CAST(CAST(order_total AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS usd FROM shop_orders),
m AS (SELECT DISTINCT month AS closed FROM r),
c AS (SELECT * FROM m JOIN r ON r.loaded < m.closed + INTERVAL 1 MONTH QUALIFY row_number() OVER (PARTITION BY closed, order_id ORDER BY loaded DESC) = 1),
n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded DESC) = 1),
b AS (SELECT coalesce(n.month, c.month) AS month, n.order_id AS n, n.usd AS nu, n.status AS ns, c.order_id AS c, c.usd AS cu, c.status AS cs
      FROM n FULL JOIN (SELECT * FROM c WHERE closed = month) c ON c.order_id = n.order_id AND c.month = n.month)
SELECT month, count(c) AS orders_at_close, CAST(coalesce(sum(cu), 0) AS DECIMAL(28,2)) AS revenue_at_close_usd,
       CAST(coalesce(sum(cu) FILTER (cs = 'returned'), 0) AS DECIMAL(28,2)) AS returned_at_close_usd, count(n) AS orders_now,
       CAST(coalesce(sum(nu), 0) AS DECIMAL(28,2)) AS revenue_now_usd, CAST(coalesce(sum(nu) FILTER (ns = 'returned'), 0) AS DECIMAL(28,2)) AS returned_now_usd,
       count(*) FILTER (n IS NOT NULL AND c IS NULL) AS late_orders
FROM b GROUP BY month

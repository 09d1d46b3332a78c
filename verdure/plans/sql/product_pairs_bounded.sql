-- Orders that hold both of two products, and each of them at all.
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items), n AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.*, a.n AS orders_a, b.n AS orders_b FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b

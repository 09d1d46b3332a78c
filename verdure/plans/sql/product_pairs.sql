-- Orders that hold both of two products.
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL

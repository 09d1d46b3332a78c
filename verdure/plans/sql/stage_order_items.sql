-- Current order lines, one per (order_id, product_id).
SELECT order_id, product_id, quantity, timezone('UTC', _fivetran_synced) AS date_load_utc
FROM order_items
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY _fivetran_synced DESC) = 1

-- Every landed order row, read back from the exported CSV files unchanged.
SELECT * FROM shop_orders

-- Product catalogue with prices rounded half up to cents.
SELECT product_id, CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS price_usd,
       name, inventory, timezone('UTC', _fivetran_synced) AS date_load_utc
FROM products

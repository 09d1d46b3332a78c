-- Current budget sheet rows keyed by the hash of the sheet row number.
SELECT md5(CAST(_row AS VARCHAR)) AS product_budget_id, product_id, quantity, month,
       timezone('UTC', _fivetran_synced) AS date_load_utc
FROM budget
QUALIFY row_number() OVER (PARTITION BY _row ORDER BY _fivetran_synced DESC) = 1

-- Product-months on more than one staged sheet row.
WITH s_budget AS (
  SELECT md5(CAST(_row AS VARCHAR)) AS product_budget_id, product_id, quantity, month,
         timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM budget QUALIFY row_number() OVER (PARTITION BY _row ORDER BY _fivetran_synced DESC) = 1)
SELECT product_id, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month, count(*) AS sheet_rows,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM s_budget GROUP BY ALL HAVING count(*) > 1

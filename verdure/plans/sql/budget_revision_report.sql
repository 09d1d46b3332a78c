-- Per sheet row: distinct versions, first and current quantity and load times.
SELECT _row, arg_max_null(product_id, _fivetran_synced) AS product_id, arg_max_null(month, _fivetran_synced) AS month,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM budget b2 WHERE b2._row = b._row)) AS versions,
       arg_min_null(quantity, _fivetran_synced) AS first_quantity, arg_max_null(quantity, _fivetran_synced) AS current_quantity,
       min(_fivetran_synced) AS first_loaded_at, max(_fivetran_synced) AS last_loaded_at
FROM budget b GROUP BY _row

-- First load time of each status per order, and the latest row's status.
SELECT order_id,
       min(_fivetran_synced) FILTER (WHERE status = 'placed') AS placed_loaded_at,
       min(_fivetran_synced) FILTER (WHERE status = 'shipped') AS shipped_loaded_at,
       min(_fivetran_synced) FILTER (WHERE status = 'delivered') AS delivered_loaded_at,
       min(_fivetran_synced) FILTER (WHERE status = 'returned') AS returned_loaded_at,
       arg_max_null(status, _fivetran_synced) AS current_status
FROM shop_orders GROUP BY order_id

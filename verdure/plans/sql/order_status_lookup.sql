-- Distinct statuses over all landed order rows.
SELECT md5(coalesce(status, '_dbt_utils_surrogate_key_null_')) AS status_order_id, status AS status_order_descr
FROM (SELECT DISTINCT status FROM shop_orders)

-- Distinct shipping services over all landed order rows; '' is named Not Shipped.
SELECT md5(coalesce(shipping_service, '_dbt_utils_surrogate_key_null_')) AS shipping_service_id,
       CASE WHEN shipping_service = '' THEN 'Not Shipped' ELSE shipping_service END AS shipping_service_name
FROM (SELECT DISTINCT shipping_service FROM shop_orders)

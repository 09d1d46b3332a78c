-- Values outside the accepted event types and promo statuses.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest),
s_promos AS (
  SELECT md5(coalesce(CAST(promo_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS promo_id, promo_id AS promo_name, CAST(discount AS DECIMAL(18,2)) AS discount_usd, status
  FROM promos
  UNION ALL SELECT md5('No Promo'), 'No Promo', CAST(0 AS DECIMAL(18,2)), 'active')
SELECT 'stage_events' AS table_name, 'event_type' AS column_name, event_type AS value, count(*) AS n_rows FROM s_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'package_shipped') GROUP BY event_type
UNION ALL
SELECT 'stage_promos', 'status', status, count(*) FROM s_promos WHERE status IS NOT NULL AND status NOT IN ('active', 'inactive') GROUP BY status

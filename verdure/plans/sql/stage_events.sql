-- Clean click stream. Los Angeles wall clock to UTC; an ambiguous fall-back time takes the
-- earlier instant (DuckDB picks the later one, so step back an hour when that reads the same).
WITH e AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1
)
SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
       timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                            THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
       nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
FROM e

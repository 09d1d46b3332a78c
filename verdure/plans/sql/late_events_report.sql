-- Events per load day, those over a day late, and the largest delay in whole hours.
WITH e_latest AS (
  SELECT *, timezone('America/Los_Angeles', created_at) AS later_instant
  FROM web_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _fivetran_synced DESC) = 1),
s_events AS (
  SELECT event_id, page_url, event_type, user_id, nullif(product_id, '') AS product_id, session_id,
         timezone('UTC', CASE WHEN timezone('America/Los_Angeles', later_instant - INTERVAL 1 HOUR) = created_at
                              THEN later_instant - INTERVAL 1 HOUR ELSE later_instant END) AS created_at_utc,
         nullif(order_id, '') AS order_id, timezone('UTC', _fivetran_synced) AS date_load_utc
  FROM e_latest)
SELECT CAST(date_load_utc AS DATE) AS load_day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(date_load_utc) - epoch_us(created_at_utc) > 86400000000) AS late_events,
       CAST(max(floor((epoch_us(date_load_utc) - epoch_us(created_at_utc)) / 3600000000)) AS BIGINT) AS max_delay_hours
FROM s_events GROUP BY 1

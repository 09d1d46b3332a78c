-- Events by the UTC day they happened, with the monthly loads that brought them.
WITH e AS (SELECT DISTINCT event_id, CAST(timezone('UTC', timezone('America/Los_Angeles', created_at)) AS DATE) AS event_day,
                  CAST(date_trunc('month', timezone('UTC', _fivetran_synced)) AS DATE) AS load FROM web_events)
SELECT event_day, count(*) AS events, count(DISTINCT load) AS loads, min(load) AS first_load_month, max(load) AS last_load_month FROM e GROUP BY event_day

-- Distinct event types over all landed click rows, copies included in the counts.
SELECT event_type, count(*) AS n_rows FROM web_events WHERE event_type IS NOT NULL GROUP BY event_type

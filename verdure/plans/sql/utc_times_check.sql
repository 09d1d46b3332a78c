-- Timestamps that change when converted from their stated zone to UTC; UTC columns never do.
WITH conv AS (SELECT 'web_events' AS table_name, 'created_at' AS column_name, event_id AS row_key, created_at AS value,
       timezone('UTC', CASE WHEN timezone('America/Los_Angeles', timezone('America/Los_Angeles', created_at) - INTERVAL 1 HOUR) = created_at
                            THEN timezone('America/Los_Angeles', created_at) - INTERVAL 1 HOUR
                            ELSE timezone('America/Los_Angeles', created_at) END) AS converted
FROM web_events)
SELECT * FROM conv WHERE converted <> value

-- One row per valid response and day with the payload's city and coordinates.
WITH v AS (SELECT request_id, payload FROM weather_responses WHERE json_valid(payload)),
d AS (SELECT request_id, payload ->> '$.address' AS city, CAST(payload ->> '$.latitude' AS DOUBLE) AS latitude,
             CAST(payload ->> '$.longitude' AS DOUBLE) AS longitude, unnest(CAST(payload -> '$.days' AS JSON[])) AS day_doc FROM v)
SELECT request_id, city, latitude, longitude, CAST(day_doc ->> '$.datetime' AS DATE) AS day,
       CAST(day_doc ->> '$.temp' AS DOUBLE) AS temp, CAST(day_doc ->> '$.tempmin' AS DOUBLE) AS tempmin,
       CAST(day_doc ->> '$.tempmax' AS DOUBLE) AS tempmax, CAST(day_doc ->> '$.humidity' AS DOUBLE) AS humidity,
       CAST(day_doc ->> '$.precip' AS DOUBLE) AS precip, day_doc ->> '$.conditions' AS conditions
FROM d

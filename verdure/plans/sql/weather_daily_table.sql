-- One row per city and day from valid responses; the latest fetch wins, then the greatest request id.
WITH v AS (SELECT request_id, city, state, fetched_at, payload FROM weather_responses WHERE json_valid(payload)),
d AS (SELECT request_id, city, state, fetched_at, CAST(payload ->> '$.latitude' AS DOUBLE) AS latitude,
             CAST(payload ->> '$.longitude' AS DOUBLE) AS longitude, unnest(CAST(payload -> '$.days' AS JSON[])) AS day_doc FROM v),
f AS (SELECT request_id, city, state, fetched_at, latitude, longitude, CAST(day_doc ->> '$.datetime' AS DATE) AS day,
             CAST(day_doc ->> '$.temp' AS DOUBLE) AS temp, CAST(day_doc ->> '$.tempmin' AS DOUBLE) AS tempmin,
             CAST(day_doc ->> '$.tempmax' AS DOUBLE) AS tempmax, CAST(day_doc ->> '$.humidity' AS DOUBLE) AS humidity,
             CAST(day_doc ->> '$.precip' AS DOUBLE) AS precip, day_doc ->> '$.conditions' AS conditions FROM d),
wd AS (SELECT city, state, day, latitude, longitude, temp, tempmin, tempmax, humidity, precip, conditions, request_id FROM f
       QUALIFY row_number() OVER (PARTITION BY city, state, day ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT * FROM wd

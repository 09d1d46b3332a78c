-- Calendar-month windows of each city's requested range, partial months clipped.
WITH r AS (SELECT city, min(date_from) AS s, max(date_to) AS e FROM weather_responses GROUP BY city),
m AS (SELECT city, s, e, CAST(unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS DATE) AS m FROM r)
SELECT city, greatest(m, s) AS window_start, least(last_day(m), e) AS window_end FROM m

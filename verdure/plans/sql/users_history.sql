-- Type-2 history of users: per key and UTC landing day the latest row; a version opens when the
-- day's updated_at exceeds every earlier day's; it closes at the next version's value.
WITH d AS (
  SELECT *, CAST(timezone('UTC', _fivetran_synced) AS DATE) AS landing_day FROM users),
dl AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY user_id, landing_day ORDER BY _fivetran_synced DESC) = 1),
r AS (SELECT *, max(updated_at) OVER (PARTITION BY user_id ORDER BY landing_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM dl),
v AS (SELECT * FROM r WHERE updated_at IS NOT NULL AND (seen IS NULL OR updated_at > seen))
SELECT user_id, updated_at, address_id, last_name, created_at, phone_number, total_orders, first_name, email, _fivetran_deleted, _fivetran_synced,
       md5(CAST(user_id AS VARCHAR) || '|' || (strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(updated_at) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0') END)) AS version_id,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY user_id ORDER BY landing_day) AS valid_to
FROM v

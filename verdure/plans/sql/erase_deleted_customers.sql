-- Customers whose latest landed row is deleted, and the addresses that only they have named.
WITH gone AS (
  SELECT user_id, count(*) AS n FROM users u GROUP BY user_id
  HAVING bool_or(_fivetran_deleted IS TRUE AND _fivetran_synced = (SELECT max(_fivetran_synced) FROM users x WHERE x.user_id = u.user_id))),
named AS (SELECT address_id, user_id FROM users UNION SELECT address_id, user_id FROM shop_orders)
SELECT 'users' AS table_name, user_id AS record_id, n AS rows_erased FROM gone
UNION ALL
SELECT 'addresses', address_id, count(*) FROM addresses
WHERE address_id IN (SELECT address_id FROM named WHERE user_id IN (SELECT user_id FROM gone))
  AND address_id NOT IN (SELECT address_id FROM named WHERE user_id NOT IN (SELECT user_id FROM gone))
GROUP BY address_id

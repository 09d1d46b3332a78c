-- Accounts that shared addresses, e-mails or phones connect, directly or through others.
WITH RECURSIVE u AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _fivetran_synced DESC) = 1),
v AS (SELECT user_id, 'a' || address_id AS value FROM u
      UNION SELECT user_id, 'e' || lower(trim(email)) FROM u WHERE trim(email) <> ''
      UNION SELECT user_id, 'p' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM u WHERE regexp_replace(phone_number, '[^0-9]', '', 'g') <> ''),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM v a JOIN v b ON a.value = b.value),
r AS (SELECT user_id, user_id AS other FROM u UNION SELECT r.user_id, l.b FROM r JOIN l ON l.a = r.other)
SELECT user_id, min(other) AS household_id, count(*) AS accounts FROM r GROUP BY user_id

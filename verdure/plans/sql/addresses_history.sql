-- Type-2 history of addresses: per key and UTC landing day the latest row; a version opens when the
-- day's _fivetran_synced exceeds every earlier day's; it closes at the next version's value.
WITH d AS (
  SELECT *, CAST(timezone('UTC', _fivetran_synced) AS DATE) AS landing_day FROM addresses),
dl AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY address_id, landing_day ORDER BY _fivetran_synced DESC) = 1),
r AS (SELECT *, max(_fivetran_synced) OVER (PARTITION BY address_id ORDER BY landing_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM dl),
v AS (SELECT * FROM r WHERE _fivetran_synced IS NOT NULL AND (seen IS NULL OR _fivetran_synced > seen))
SELECT address_id, zipcode, country, address, state, _fivetran_deleted, _fivetran_synced,
       md5(CAST(address_id AS VARCHAR) || '|' || (strftime(timezone('UTC', _fivetran_synced), '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(_fivetran_synced) % 1000000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(microsecond(_fivetran_synced) % 1000000 AS VARCHAR), 6, '0'), '0') END)) AS version_id,
       _fivetran_synced AS valid_from,
       lead(_fivetran_synced) OVER (PARTITION BY address_id ORDER BY landing_day) AS valid_to
FROM v

-- Current delivery addresses: latest landed version per address_id, load time as UTC wall clock.
SELECT address_id, zipcode, country, address, state, timezone('UTC', _fivetran_synced) AS date_load_utc
FROM addresses
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY _fivetran_synced DESC) = 1

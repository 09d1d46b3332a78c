-- Each order with the user and address versions valid when it was created. A version opens when a day's
-- latest row has a greater check value than every earlier day's, and closes at the next one's value.
WITH o AS (SELECT order_id, user_id, address_id, created_at FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1),
ud AS (SELECT *, CAST(timezone('UTC', _fivetran_synced) AS DATE) AS day FROM users QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY _fivetran_synced DESC) = 1),
us AS (SELECT *, max(updated_at) OVER (PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM ud),
uv AS (SELECT *, updated_at AS f, lead(updated_at) OVER (PARTITION BY user_id ORDER BY day) AS t FROM us WHERE seen IS NULL OR updated_at > seen),
ad AS (SELECT *, CAST(timezone('UTC', _fivetran_synced) AS DATE) AS day FROM addresses QUALIFY row_number() OVER (PARTITION BY address_id, day ORDER BY _fivetran_synced DESC) = 1),
av AS (SELECT *, _fivetran_synced AS f, lead(_fivetran_synced) OVER (PARTITION BY address_id ORDER BY day) AS t FROM ad)
SELECT o.order_id, o.user_id, timezone('UTC', o.created_at) AS created_at_utc, uv.email, uv.phone_number, uv.f AS user_valid_from,
       av.country AS shipped_country, av.state AS shipped_state, av.zipcode AS shipped_zipcode, av.address AS shipped_address, av.f AS address_valid_from
FROM o LEFT JOIN uv ON uv.user_id = o.user_id AND uv.f <= o.created_at AND (uv.t IS NULL OR o.created_at < uv.t)
LEFT JOIN av ON av.address_id = o.address_id AND av.f <= o.created_at AND (av.t IS NULL OR o.created_at < av.t)

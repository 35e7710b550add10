-- Each loaded cart with its owner's latest address up to then.
WITH homes AS (
    SELECT * FROM bronze_user_address WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, loaded_at ORDER BY
        address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
        statecode DESC NULLS LAST, postalcode DESC NULLS LAST, latitude DESC NULLS LAST,
        longitude DESC NULLS LAST, country DESC NULLS LAST) = 1
)
SELECT c.id AS cart_id, c.batch_id, c.userid, c.loaded_at, city, statecode, postalcode, country,
       h.loaded_at AS address_loaded_at
FROM bronze_carts c ASOF LEFT JOIN homes h ON c.userid = h.user_id AND c.loaded_at >= h.loaded_at

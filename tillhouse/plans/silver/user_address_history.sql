-- One version for each change of a user's address.
WITH loads AS (
    SELECT * FROM bronze_user_address WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, loaded_at ORDER BY
        address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
        statecode DESC NULLS LAST, postalcode DESC NULLS LAST, latitude DESC NULLS LAST,
        longitude DESC NULLS LAST, country DESC NULLS LAST) = 1
), changes AS (
    SELECT *, to_json(struct_pack(
        address, city, state, statecode, postalcode, latitude, longitude, country)) AS content
    FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY user_id ORDER BY loaded_at)
)
SELECT user_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       address, city, state, statecode, postalcode, latitude, longitude, country,
       loaded_at AS valid_from, lead(loaded_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY loaded_at)

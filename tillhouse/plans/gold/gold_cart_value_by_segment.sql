-- Current users and carts by country, gender and age band.
WITH carts AS (
    SELECT * FROM bronze_carts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        batch_id DESC NULLS LAST, userid DESC NULLS LAST, total DESC NULLS LAST,
        discountedtotal DESC NULLS LAST, totalproducts DESC NULLS LAST,
        totalquantity DESC NULLS LAST) = 1
), profiles AS (
    SELECT * FROM bronze_users WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        batch_id DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST,
        maidenname DESC NULLS LAST, age DESC NULLS LAST, gender DESC NULLS LAST,
        email DESC NULLS LAST, phone DESC NULLS LAST, username DESC NULLS LAST,
        birthdate DESC NULLS LAST, image DESC NULLS LAST, bloodgroup DESC NULLS LAST,
        height DESC NULLS LAST, weight DESC NULLS LAST, eyecolor DESC NULLS LAST) = 1
), homes AS (
    SELECT * FROM bronze_user_address WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY
        batch_id DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
        state DESC NULLS LAST, statecode DESC NULLS LAST, postalcode DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST, country DESC NULLS LAST) = 1
)
SELECT country, gender, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_band,
       count(DISTINCT u.id) AS user_count,
       count(DISTINCT u.id) FILTER (c.id IS NOT NULL) AS users_with_carts,
       count(c.id) AS cart_count,
       coalesce(sum(CAST(CAST(discountedtotal AS VARCHAR) AS DECIMAL(38, 2))), 0) AS cart_value
FROM profiles u LEFT JOIN homes ON user_id = u.id FULL JOIN carts c ON c.userid = u.id
GROUP BY 1, 2, 3

-- Rows that refer to a cart, user or address which is not there.
WITH checked AS (
    SELECT 'line_to_cart' AS link, cart_id AS id, EXISTS (
        SELECT 1 FROM bronze_carts b WHERE b.id = a.cart_id AND b.batch_id = a.batch_id) AS found
    FROM bronze_cart_products a
    UNION ALL
    SELECT 'address_to_user', user_id, EXISTS (
        SELECT 1 FROM bronze_users b WHERE b.id = a.user_id AND b.batch_id = a.batch_id)
    FROM bronze_user_address a
    UNION ALL
    SELECT 'user_to_address', id, EXISTS (
        SELECT 1 FROM bronze_user_address b WHERE b.user_id = a.id AND b.batch_id = a.batch_id)
    FROM bronze_users a
    UNION ALL
    SELECT 'cart_to_user', userid, EXISTS (SELECT 1 FROM bronze_users b WHERE b.id = a.userid)
    FROM bronze_carts a
)
SELECT link, count(found) AS checked_rows, count(found) - count(id) AS null_rows,
       count(id) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT found) AS orphan_ids
FROM (VALUES ('line_to_cart'), ('address_to_user'), ('user_to_address'), ('cart_to_user')) t(link)
LEFT JOIN checked USING (link)
GROUP BY link

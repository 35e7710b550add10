-- The newest header of each cart with the distinct lines of the same batch.
WITH headers AS (
    SELECT * FROM bronze_carts WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        batch_id DESC NULLS LAST, userid DESC NULLS LAST, total DESC NULLS LAST,
        discountedtotal DESC NULLS LAST, totalproducts DESC NULLS LAST,
        totalquantity DESC NULLS LAST) = 1
)
SELECT h.id AS cart_id, h.userid, h.total AS cart_total, h.batch_id,
       l.cart_id IS NOT NULL AS has_line, l.product_id, l.title, l.price, l.quantity, l.total,
       l.discountpercentage, l.discountedtotal
FROM headers h
LEFT JOIN (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bronze_cart_products) l
    ON l.cart_id = h.id AND l.batch_id = h.batch_id

-- Cart lines with the owner from each distinct header of the same batch.
SELECT cart_id, batch_id, userid, product_id, quantity, discountedtotal
FROM (SELECT DISTINCT id AS cart_id, batch_id, userid FROM bronze_carts)
JOIN bronze_cart_products USING (cart_id, batch_id)

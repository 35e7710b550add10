-- Demand and discount per product in the newest version of each cart.
SELECT product_id, count(DISTINCT cart_id) AS cart_count, CAST(sum(quantity) AS BIGINT) AS units,
       sum(CAST(CAST(total AS VARCHAR) AS DECIMAL(38, 2))) AS list_amount,
       sum(CAST(CAST(discountedtotal AS VARCHAR) AS DECIMAL(38, 2))) AS discounted_amount,
       CAST(list_amount - discounted_amount AS DOUBLE) / CAST(nullif(list_amount, 0) AS DOUBLE)
           AS discount_rate
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bronze_cart_products)
JOIN (SELECT id AS cart_id, max(batch_id) AS batch_id FROM bronze_carts GROUP BY id)
    USING (cart_id, batch_id)
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND total IS NOT NULL
      AND discountedtotal IS NOT NULL
GROUP BY product_id

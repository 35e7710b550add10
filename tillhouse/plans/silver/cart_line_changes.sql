-- Products that differ between one load of a cart and the next.
WITH steps AS (
    SELECT id AS cart_id, batch_id,
           lag(batch_id) OVER (PARTITION BY id ORDER BY batch_id) AS previous_batch_id
    FROM (SELECT DISTINCT id, batch_id FROM bronze_carts)
    QUALIFY previous_batch_id IS NOT NULL
), held AS (
    SELECT cart_id AS id, batch_id AS snapshot, product_id,
           CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM bronze_cart_products)
    WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT cart_id, batch_id, product_id, previous_batch_id,
       CASE WHEN a.units IS NULL THEN 'added' WHEN b.units IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       a.units AS old_quantity, b.units AS new_quantity
FROM (SELECT * FROM steps JOIN held ON id = cart_id AND snapshot = previous_batch_id) a
FULL JOIN (SELECT * FROM steps JOIN held ON id = cart_id AND snapshot = batch_id) b
    USING (cart_id, batch_id, previous_batch_id, product_id)
WHERE a.units IS DISTINCT FROM b.units

-- Header figures of a loaded cart that differ from those of its lines.
WITH figures AS (
    SELECT true AS is_header, id AS cart_id, batch_id,
           [CAST(total AS VARCHAR), CAST(discountedtotal AS VARCHAR),
            CAST(totalquantity AS VARCHAR), CAST(totalproducts AS VARCHAR)] AS texts
    FROM bronze_carts
    UNION ALL
    SELECT false, cart_id, batch_id,
           [CAST(total AS VARCHAR), CAST(discountedtotal AS VARCHAR),
            CAST(quantity AS VARCHAR), '1']
    FROM bronze_cart_products
), measures AS (
    SELECT is_header, cart_id, batch_id, CAST(unnest(texts) AS DECIMAL(38, 2)) AS value,
           unnest(['total', 'discountedtotal', 'totalquantity', 'totalproducts']) AS measure
    FROM figures WHERE cart_id IS NOT NULL
)
SELECT cart_id, batch_id, measure, sum(value) FILTER (is_header) AS header_value,
       coalesce(sum(value) FILTER (NOT is_header), 0) AS line_value
FROM measures GROUP BY cart_id, batch_id, measure
HAVING count(value) = count(*) AND header_value <> line_value

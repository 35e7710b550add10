-- Cart products and stock codes whose names share at least three quarters of their words.
WITH titles AS (
    SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT DISTINCT product_id, title FROM bronze_cart_products WHERE product_id IS NOT NULL)
), descriptions AS (
    SELECT *, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS words
    FROM (SELECT DISTINCT stockcode, description FROM bronze_online_retail
          WHERE stockcode IS NOT NULL)
), compared AS (
    SELECT product_id, stockcode, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM (SELECT product_id, title, len(words) AS size, unnest(words) AS word FROM titles) a
    JOIN (SELECT stockcode, description, len(words) AS size, unnest(words) AS word
          FROM descriptions) b USING (word)
    GROUP BY product_id, title, a.size, stockcode, description, b.size
)
SELECT product_id, stockcode, max(similarity) AS similarity
FROM compared WHERE similarity >= 0.75 GROUP BY ALL

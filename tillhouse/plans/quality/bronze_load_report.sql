-- Batches and rows per bronze table and load date.
WITH loads AS (
    SELECT 'carts' AS table_name, batch_id, loaded_at FROM bronze_carts
    UNION ALL SELECT 'cart_products' AS table_name, batch_id, loaded_at FROM bronze_cart_products
    UNION ALL SELECT 'users' AS table_name, batch_id, loaded_at FROM bronze_users
    UNION ALL SELECT 'user_address' AS table_name, batch_id, loaded_at FROM bronze_user_address
    UNION ALL SELECT 'online_retail' AS table_name, batch_id, loaded_at FROM bronze_online_retail
), batches AS (
    SELECT table_name, CAST(loaded_at AS DATE) AS load_date, batch_id, count(*) AS n
    FROM loads GROUP BY ALL
)
SELECT table_name, load_date, count(*) AS batch_count, CAST(sum(n) AS BIGINT) AS row_count,
       max(n) AS largest_batch, CAST(sum(sum(n)) OVER by_date AS BIGINT) AS rows_to_date,
       CAST(load_date - lag(load_date) OVER by_date AS INTEGER) AS days_since_previous
FROM batches GROUP BY table_name, load_date
WINDOW by_date AS (PARTITION BY table_name ORDER BY load_date)

-- Days with under a third of the least, or over three times the most, rows of the eight same
-- weekdays before.
WITH loads AS (
    SELECT table_name, loaded_at::DATE AS day, count(*) AS row_count
    FROM (SELECT 'carts' AS table_name, loaded_at FROM bronze_carts
          UNION ALL SELECT 'cart_products', loaded_at FROM bronze_cart_products
          UNION ALL SELECT 'users', loaded_at FROM bronze_users
          UNION ALL SELECT 'user_address', loaded_at FROM bronze_user_address
          UNION ALL SELECT 'online_retail', loaded_at FROM bronze_online_retail)
    GROUP BY ALL
), calendar AS (
    SELECT table_name,
           unnest(generate_series(min(day), (SELECT max(day) FROM loads), INTERVAL 1 DAY))::DATE
               AS day
    FROM loads GROUP BY table_name
), days AS (
    SELECT table_name, day, coalesce(row_count, 0) AS row_count
    FROM calendar LEFT JOIN loads USING (table_name, day)
)
SELECT d.table_name, d.day, d.row_count, min(e.row_count) AS quietest, max(e.row_count) AS busiest,
       CASE WHEN d.row_count = 0 AND quietest > 0 THEN 'missing'
            WHEN 3 * d.row_count < quietest THEN 'low'
            WHEN d.row_count > 3 * busiest THEN 'high' END AS finding
FROM days d
JOIN days e ON e.table_name = d.table_name AND d.day - e.day IN (7, 14, 21, 28, 35, 42, 49, 56)
GROUP BY d.table_name, d.day, d.row_count
HAVING count(*) = 8 AND finding IS NOT NULL

-- Counts, lengths and ranges of every loaded column. The outer joins keep an empty table listed.
WITH cells AS (
    SELECT 'carts' AS table_name, * FROM (UNPIVOT (
        SELECT present, [typeof(COLUMNS(* EXCLUDE (present))),
                         CAST(COLUMNS(* EXCLUDE (present)) AS VARCHAR)]
        FROM (SELECT t.* FROM (VALUES (1))
              LEFT JOIN (SELECT 1 AS present, * FROM bronze_carts) t ON true)
    ) ON COLUMNS(* EXCLUDE (present, batch_id, loaded_at)))
    UNION ALL
    SELECT 'cart_products' AS table_name, * FROM (UNPIVOT (
        SELECT present, [typeof(COLUMNS(* EXCLUDE (present))),
                         CAST(COLUMNS(* EXCLUDE (present)) AS VARCHAR)]
        FROM (SELECT t.* FROM (VALUES (1))
              LEFT JOIN (SELECT 1 AS present, * FROM bronze_cart_products) t ON true)
    ) ON COLUMNS(* EXCLUDE (present, batch_id, loaded_at)))
    UNION ALL
    SELECT 'users' AS table_name, * FROM (UNPIVOT (
        SELECT present, [typeof(COLUMNS(* EXCLUDE (present))),
                         CAST(COLUMNS(* EXCLUDE (present)) AS VARCHAR)]
        FROM (SELECT t.* FROM (VALUES (1))
              LEFT JOIN (SELECT 1 AS present, * FROM bronze_users) t ON true)
    ) ON COLUMNS(* EXCLUDE (present, batch_id, loaded_at)))
    UNION ALL
    SELECT 'user_address' AS table_name, * FROM (UNPIVOT (
        SELECT present, [typeof(COLUMNS(* EXCLUDE (present))),
                         CAST(COLUMNS(* EXCLUDE (present)) AS VARCHAR)]
        FROM (SELECT t.* FROM (VALUES (1))
              LEFT JOIN (SELECT 1 AS present, * FROM bronze_user_address) t ON true)
    ) ON COLUMNS(* EXCLUDE (present, batch_id, loaded_at)))
    UNION ALL
    SELECT 'online_retail' AS table_name, * FROM (UNPIVOT (
        SELECT present, [typeof(COLUMNS(* EXCLUDE (present))),
                         CAST(COLUMNS(* EXCLUDE (present)) AS VARCHAR)]
        FROM (SELECT t.* FROM (VALUES (1))
              LEFT JOIN (SELECT 1 AS present, * FROM bronze_online_retail) t ON true)
    ) ON COLUMNS(* EXCLUDE (present, batch_id, loaded_at)))
), typed AS (
    SELECT table_name, name AS column_name, present, value[1] AS kind,
           CASE WHEN value = ['DOUBLE', '-0.0'] THEN '0.0' ELSE value[2] END AS text,
           CASE WHEN kind IN ('BIGINT', 'DOUBLE') THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM cells
)
SELECT table_name, column_name, count(present) AS row_count,
       count(present) - count(text) AS null_count, count(DISTINCT text) AS distinct_count,
       CASE WHEN kind = 'VARCHAR' THEN count(*) FILTER (trim(text, ' ') = '') END AS blank_count,
       CASE WHEN kind = 'VARCHAR' THEN max(length(text)) END AS max_length,
       min(number) AS min_number, max(number) AS max_number
FROM typed GROUP BY table_name, column_name, kind

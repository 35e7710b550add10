-- Days from invoice to load, per load month.
WITH months AS (
    SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS load_month, count(*) AS row_count,
           count(delay) AS n, count(*) FILTER (delay > 1) AS late_rows,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (SELECT loaded_at,
                 CAST(CAST(loaded_at AS DATE) - CAST(invoicedate AS DATE) AS INTEGER) AS delay
          FROM bronze_online_retail)
    GROUP BY 1
)
SELECT load_month, row_count, row_count - n AS undated_rows, late_rows,
       delays[(n + 1) // 2] AS median_delay, delays[(99 * n + 99) // 100] AS p99_delay,
       delays[n] AS max_delay
FROM months

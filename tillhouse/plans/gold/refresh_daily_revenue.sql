-- Daily revenue rebuilt in full, beside what it was from the loads before December 2024.
WITH lines AS (
    SELECT CAST(invoicedate AS DATE) AS invoice_day, min(loaded_at) < DATE '2024-12-01' AS early,
           quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM bronze_online_retail WHERE invoicedate IS NOT NULL AND unitprice > 0
    GROUP BY invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid,
             country
)
SELECT invoice_day, count(*) AS line_count, sum(amount) AS net_amount,
       sum(amount) FILTER (early) AS previous_amount,
       CASE WHEN bool_and(early) THEN 'unchanged' WHEN bool_or(early) THEN 'restated'
            ELSE 'new' END AS change_type
FROM lines GROUP BY invoice_day

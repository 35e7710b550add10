-- Each customer's invoice rows, split where more than 30 minutes pass.
WITH marked AS (
    SELECT customerid, invoicedate, invoiceno,
           invoicedate > lag(invoicedate) OVER (PARTITION BY customerid ORDER BY invoicedate)
                         + INTERVAL 30 MINUTES AS opens
    FROM bronze_online_retail WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerid ORDER BY invoicedate) AS visit
    FROM marked
)
SELECT customerid, min(invoicedate) AS visit_start, max(invoicedate) AS visit_end,
       count(*) AS row_count, count(DISTINCT invoiceno) AS invoice_count
FROM numbered GROUP BY customerid, visit

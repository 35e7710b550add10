-- Sales and returns by month and country, with all subtotals.
WITH lines AS (
    SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
)
SELECT ['month_country', 'month', 'country', 'all'][grouping(invoice_month, country) + 1] AS grain,
       invoice_month, country,
       coalesce(sum(amount) FILTER (quantity > 0), 0) AS gross_amount,
       coalesce(sum(-amount) FILTER (quantity < 0), 0) AS returned_amount,
       sum(amount) AS net_amount,
       count(DISTINCT invoiceno) AS invoice_count, count(DISTINCT customerid) AS customer_count
FROM (SELECT *, CAST(date_trunc('month', invoicedate) AS DATE) AS invoice_month FROM lines)
WHERE invoicedate IS NOT NULL AND unitprice > 0
GROUP BY CUBE (invoice_month, country) HAVING count(*) > 0

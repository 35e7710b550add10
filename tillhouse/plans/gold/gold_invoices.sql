-- One header per invoice number.
WITH lines AS (
    SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
)
SELECT invoiceno, min(invoicedate) AS invoiced_at, min(customerid) AS customerid,
       min(country) AS country, count(*) AS line_count, count(DISTINCT stockcode) AS product_count,
       CAST(sum(quantity) AS BIGINT) AS units,
       coalesce(sum(amount) FILTER (unitprice > 0), 0) AS net_amount,
       count(DISTINCT customerid) > 1 OR count(DISTINCT country) > 1 AS conflicting
FROM lines WHERE invoiceno IS NOT NULL GROUP BY invoiceno

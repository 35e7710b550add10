-- Loaded sales and returns per invoice hour and country.
SELECT date_trunc('hour', invoicedate) AS hour_start, country, count(*) AS row_count,
       coalesce(sum(amount) FILTER (quantity > 0), 0) AS gross_amount,
       coalesce(sum(-amount) FILTER (quantity < 0), 0) AS returned_amount
FROM (SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
      FROM bronze_online_retail WHERE invoicedate IS NOT NULL AND unitprice > 0)
GROUP BY 1, 2

-- Each distinct invoice line, valued and classed.
SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country,
       quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount,
       CASE WHEN quantity > 0 AND unitprice > 0 THEN 'purchase'
            WHEN quantity < 0 AND unitprice > 0 THEN 'return'
            ELSE 'adjustment' END AS line_type,
       count(*) AS copies, min(batch_id) AS first_batch_id
FROM bronze_online_retail
GROUP BY invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country

-- Each return with the latest purchase of the same product by the same customer.
WITH lines AS (
    SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail WHERE unitprice > 0
), purchases AS (
    SELECT * FROM lines WHERE quantity > 0 AND invoicedate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, stockcode, invoicedate
                               ORDER BY invoiceno DESC NULLS LAST, quantity DESC) = 1
)
SELECT r.invoiceno, r.stockcode, r.customerid, r.invoicedate, r.quantity,
       p.invoiceno AS purchase_invoiceno, p.invoicedate AS purchased_at,
       p.quantity AS purchased_quantity,
       CAST(CAST(r.invoicedate AS DATE) - CAST(p.invoicedate AS DATE) AS INTEGER) AS days_to_return
FROM (SELECT * FROM lines WHERE quantity < 0) r
ASOF LEFT JOIN purchases p
    ON r.customerid = p.customerid AND r.stockcode = p.stockcode AND r.invoicedate >= p.invoicedate

-- The ten products with the highest net amount in each month and country.
WITH lines AS (
    SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
), sold AS (
    SELECT CAST(date_trunc('month', invoicedate) AS DATE) AS invoice_month, country, stockcode,
           sum(amount) AS net_amount, CAST(sum(quantity) AS BIGINT) AS units
    FROM lines
    WHERE stockcode IS NOT NULL AND country IS NOT NULL AND invoicedate IS NOT NULL
          AND unitprice > 0
    GROUP BY ALL
)
SELECT invoice_month, country,
       CAST(row_number() OVER (PARTITION BY invoice_month, country
                               ORDER BY net_amount DESC, stockcode) AS INTEGER) AS place,
       stockcode, net_amount, units
FROM sold WHERE net_amount > 0 QUALIFY place <= 10

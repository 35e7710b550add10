-- Customers scored from 1 to 5 on recency, frequency and spend.
WITH lines AS (
    SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
), figures AS (
    SELECT customerid, CAST(max(max(day)) OVER () - max(day) AS INTEGER) AS recency_days,
           count(DISTINCT invoiceno) AS frequency, sum(amount) AS spend, count(*) OVER () AS n
    FROM (SELECT *, CAST(invoicedate AS DATE) AS day FROM lines)
    WHERE customerid IS NOT NULL AND day IS NOT NULL AND quantity > 0 AND unitprice > 0
    GROUP BY customerid
)
SELECT customerid, recency_days, frequency, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n AS INTEGER) AS m_score
FROM figures

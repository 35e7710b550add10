-- Net revenue for every calendar day of each country, with moving sums.
WITH lines AS (
    SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
), traded AS (
    SELECT country, CAST(invoicedate AS DATE) AS invoice_day, sum(amount) AS amount
    FROM lines WHERE country IS NOT NULL AND invoicedate IS NOT NULL AND unitprice > 0 GROUP BY ALL
), calendar AS (
    SELECT country, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE)
                        AS invoice_day
    FROM (SELECT country, min(invoice_day) AS first_day, max(invoice_day) AS last_day
          FROM traded GROUP BY country)
), days AS (
    SELECT country, invoice_day, coalesce(amount, 0) AS net_amount
    FROM calendar LEFT JOIN traded USING (country, invoice_day)
)
SELECT d.*,
       sum(d.net_amount) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS amount_7d,
       sum(d.net_amount) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING) AS amount_28d,
       sum(d.net_amount) OVER (PARTITION BY d.country, year(d.invoice_day) ORDER BY d.invoice_day)
           AS amount_ytd,
       p.net_amount AS amount_prior_year
FROM days d LEFT JOIN days p ON p.country = d.country AND p.invoice_day = d.invoice_day - 364
WINDOW by_day AS (PARTITION BY d.country ORDER BY d.invoice_day)

-- Buyers of each monthly cohort in every month since.
WITH active AS (
    SELECT customerid, month, min(month) OVER (PARTITION BY customerid) AS cohort_month
    FROM (SELECT DISTINCT customerid, CAST(date_trunc('month', invoicedate) AS DATE) AS month
          FROM bronze_online_retail
          WHERE customerid IS NOT NULL AND invoicedate IS NOT NULL
                AND quantity > 0 AND unitprice > 0)
), grid AS (
    SELECT cohort_month, cohort_size, CAST(unnest(generate_series(0, age)) AS INTEGER)
                                          AS months_after
    FROM (SELECT cohort_month, count(DISTINCT customerid) AS cohort_size,
                 date_diff('month', cohort_month, (SELECT max(month) FROM active)) AS age
          FROM active GROUP BY cohort_month)
)
SELECT g.cohort_month, months_after, cohort_size, count(customerid) AS active_customers,
       count(customerid) / cohort_size AS retention
FROM grid g LEFT JOIN active a
    ON a.cohort_month = g.cohort_month AND date_diff('month', a.cohort_month, month) = months_after
GROUP BY g.cohort_month, months_after, cohort_size

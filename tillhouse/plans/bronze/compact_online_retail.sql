-- What each monthly folder holds. The number of its files depends on the target size.
SELECT coalesce(strftime(invoicedate, '%Y-%m'), 'undated') AS invoice_month,
       count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       sum(quantity)::BIGINT AS quantity_sum,
       min(invoicedate) AS first_at, max(invoicedate) AS last_at
FROM bronze_online_retail
GROUP BY invoice_month

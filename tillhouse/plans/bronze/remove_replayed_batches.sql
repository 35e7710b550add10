-- Each invoice batch with the earliest batch that has the same bag of rows.
WITH batches AS (
    SELECT batch_id, count(*) AS row_count,
           list_sort(list(struct_pack(invoiceno, stockcode, description, quantity, invoicedate,
                                      unitprice, customerid, country))) AS content
    FROM bronze_online_retail GROUP BY batch_id
)
SELECT batch_id, row_count,
       nullif(min(batch_id) OVER (PARTITION BY content), batch_id) AS replay_of,
       CASE WHEN replay_of IS NULL THEN row_count ELSE 0 END AS rows_kept
FROM batches

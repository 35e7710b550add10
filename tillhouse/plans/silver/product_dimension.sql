-- One record per stock code.
WITH lines AS (
    SELECT *, nullif(trim(description, ' '), '') AS name,
           count(*) OVER (PARTITION BY stockcode, name) AS uses
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
    WHERE stockcode IS NOT NULL
)
SELECT stockcode, first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS description,
       count(DISTINCT name) AS description_count,
       min(invoicedate) AS first_seen, max(invoicedate) AS last_seen,
       first(unitprice ORDER BY invoicedate DESC, unitprice DESC)
           FILTER (quantity > 0 AND unitprice > 0 AND invoicedate IS NOT NULL) AS latest_price,
       count(*) AS line_count
FROM lines GROUP BY stockcode

-- Products ranked by gross amount and classed by cumulative share.
WITH lines AS (
    SELECT *, quantity * CAST(CAST(unitprice AS VARCHAR) AS DECIMAL(19, 4)) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (batch_id, loaded_at) FROM bronze_online_retail)
), sold AS (
    SELECT stockcode, sum(amount) FILTER (quantity > 0) AS gross_amount,
           sum(greatest(-quantity, 0)) / sum(greatest(quantity, 0)) AS return_rate
    FROM lines WHERE stockcode IS NOT NULL AND unitprice > 0
    GROUP BY stockcode HAVING gross_amount > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(gross_amount) OVER best_first AS reached,
           sum(gross_amount) OVER () AS whole
    FROM sold WINDOW best_first AS (ORDER BY gross_amount DESC, stockcode)
)
SELECT stockcode, place, gross_amount,
       CAST(reached AS DOUBLE) / CAST(whole AS DOUBLE) AS cumulative_share,
       CASE WHEN 5 * (reached - gross_amount) < 4 * whole THEN 'A'
            WHEN 20 * (reached - gross_amount) < 19 * whole THEN 'B' ELSE 'C' END AS abc_class,
       return_rate
FROM ranked

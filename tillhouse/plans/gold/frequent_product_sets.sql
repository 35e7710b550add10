-- Product sets on at least ten invoices and half a percent of all, grown one product at a time.
WITH RECURSIVE members AS (
    SELECT DISTINCT invoiceno, stockcode FROM bronze_online_retail
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0 AND unitprice > 0
), baskets AS (
    SELECT count(DISTINCT invoiceno) AS n FROM members
), found(invoiceno, stockcodes) AS (
    SELECT invoiceno, [stockcode] FROM members
    QUALIFY 200 * count(*) OVER (PARTITION BY stockcode) >= (SELECT greatest(n, 2000) FROM baskets)
    UNION ALL
    SELECT invoiceno, list_append(stockcodes, stockcode)
    FROM found JOIN members USING (invoiceno) WHERE stockcode > stockcodes[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY stockcodes, stockcode)
            >= (SELECT greatest(n, 2000) FROM baskets)
)
SELECT stockcodes, CAST(len(stockcodes) AS INTEGER) AS set_size, count(*) AS basket_count,
       count(*) / (SELECT n FROM baskets) AS support
FROM found GROUP BY stockcodes

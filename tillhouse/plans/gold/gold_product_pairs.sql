-- Product pairs on at least five invoices, by brute force.
WITH members AS (
    SELECT DISTINCT invoiceno, stockcode FROM bronze_online_retail
    WHERE invoiceno IS NOT NULL AND stockcode IS NOT NULL AND quantity > 0 AND unitprice > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY stockcode) AS baskets FROM members
)
SELECT a.stockcode AS stockcode_a, b.stockcode AS stockcode_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT invoiceno) FROM members) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.invoiceno = b.invoiceno AND a.stockcode < b.stockcode
GROUP BY a.stockcode, b.stockcode, a.baskets, b.baskets HAVING count(*) >= 5

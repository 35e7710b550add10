-- Invoice rows priced over eight times, or under an eighth of, their product's lower median.
WITH priced AS (
    SELECT * FROM bronze_online_retail WHERE unitprice > 0
), usual AS (
    SELECT stockcode, list(unitprice ORDER BY unitprice)[(count(*) + 1) // 2] AS usual_price
    FROM priced GROUP BY stockcode
)
SELECT invoiceno, stockcode, invoicedate, batch_id, unitprice, usual_price,
       CASE WHEN unitprice > usual_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN usual USING (stockcode)
WHERE unitprice > 8 * usual_price OR 8 * unitprice < usual_price

-- Sales at ten times or a tenth of their stock code's median price.
-- uses: sale_lines
SELECT invoice, stockcode, description, quantity, invoice_date, price, customer_id, country,
       usual_price, price / usual_price AS price_ratio
FROM sale_lines
JOIN (
    SELECT stockcode, quantile_disc(price, 0.5) AS usual_price
    FROM sale_lines WHERE price > 0 GROUP BY stockcode HAVING count(*) >= 10
) USING (stockcode)
WHERE price > 0 AND (price >= 10 * usual_price OR 10 * price <= usual_price)

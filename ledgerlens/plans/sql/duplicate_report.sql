-- Standardized raw lines that occur more than once.
-- uses: standardized_line_sources
SELECT invoice, stockcode, description, quantity, invoice_date, price, customer_id, country, count(*) AS copies
FROM standardized_line_sources
WHERE file_id IS NULL
GROUP BY ALL
HAVING count(*) > 1

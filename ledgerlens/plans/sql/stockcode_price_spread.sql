-- Stock codes sold at more than one price.
-- uses: sale_lines
SELECT stockcode, count(*) AS line_count, count(DISTINCT price) AS price_count,
       count(DISTINCT description) AS description_count, min(price) AS min_price, max(price) AS max_price,
       sum(value) AS revenue
FROM sale_lines
GROUP BY stockcode
HAVING price_count > 1

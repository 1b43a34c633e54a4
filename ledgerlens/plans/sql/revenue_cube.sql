-- Sales for every subset of year, country and customer type.
-- uses: sale_lines
SELECT year(invoice_date)::INTEGER AS sales_year, country, customer_type,
       sum(value) AS revenue, sum(quantity)::BIGINT AS units_sold, count(DISTINCT invoice) AS order_count
FROM sale_lines
GROUP BY CUBE (sales_year, country, customer_type)
HAVING count(*) > 0

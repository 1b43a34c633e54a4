-- Totals per day and country once all lines have arrived.
-- uses: valued_lines
SELECT invoice_date::DATE AS sales_date, country, count(*) AS line_count,
       coalesce(sum(value) FILTER (is_sale), 0) AS revenue,
       coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units_sold,
       abs(coalesce(sum(value) FILTER (is_return = 't'), 0)) AS returned_value
FROM valued_lines
GROUP BY ALL

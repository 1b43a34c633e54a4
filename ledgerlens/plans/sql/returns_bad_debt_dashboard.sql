-- Returns and write-offs per year and overall.
-- uses: valued_lines
SELECT coalesce(year(invoice_date)::VARCHAR, 'all') AS year_label,
       count(*) FILTER (is_return = 't') AS return_lines,
       abs(coalesce(sum(quantity) FILTER (is_return = 't'), 0))::BIGINT AS returned_units,
       abs(coalesce(sum(value) FILTER (is_return = 't'), 0)) AS returned_value,
       return_lines / nullif(count(*), 0) AS return_line_share,
       count(*) FILTER (is_adjustment = 't') AS bad_debt_lines,
       abs(coalesce(sum(value) FILTER (is_adjustment = 't'), 0)) AS bad_debt_value
FROM valued_lines
GROUP BY ROLLUP (year(invoice_date))

-- Returns against sales for every returned product.
-- uses: valued_lines
SELECT stockcode, description,
       count(*) FILTER (is_return = 't') AS return_lines,
       abs(sum(quantity) FILTER (is_return = 't'))::BIGINT AS returned_units,
       abs(sum(value) FILTER (is_return = 't')) AS returned_value,
       coalesce(sum(quantity) FILTER (is_sale), 0)::BIGINT AS units_sold,
       CASE WHEN units_sold > 0 THEN returned_units / units_sold END AS return_rate
FROM valued_lines
GROUP BY stockcode, description
HAVING return_lines > 0

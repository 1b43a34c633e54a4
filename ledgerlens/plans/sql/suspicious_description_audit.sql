-- What moved under suspicious or unknown descriptions.
-- uses: valued_lines
SELECT description, count(*) AS line_count, sum(quantity)::BIGINT AS net_units, sum(value) AS net_value,
       count(*) FILTER (is_return = 't') AS return_lines,
       count(*) FILTER (is_zero_price = 't') AS zero_price_lines
FROM valued_lines
WHERE has_suspicious_description = 't' OR description = 'Unknown'
GROUP BY description

-- Counts before and after cleaning.
-- uses: clean_transactions
SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
       (SELECT count(*) FROM invoice_lines WHERE description IS NULL) AS missing_descriptions,
       (SELECT count(*) FROM invoice_lines WHERE customer_id IS NULL) AS missing_customers,
       (SELECT count(*) FROM invoice_lines) - count(*) AS duplicates_removed,
       count(*) AS clean_rows,
       count(*) FILTER (invoice IS NULL OR stockcode IS NULL OR quantity IS NULL OR invoice_date IS NULL
                        OR price IS NULL OR country IS NULL) AS incomplete_rows,
       count(*) FILTER (quantity <= 0) AS nonpositive_quantities,
       count(*) FILTER (price < 0) AS negative_prices,
       count(*) FILTER (is_return) AS return_rows,
       count(*) FILTER (is_adjustment) AS adjustment_rows,
       count(*) FILTER (is_zero_price) AS zero_price_rows,
       count(*) FILTER (has_suspicious_description) AS suspicious_rows
FROM clean_transactions

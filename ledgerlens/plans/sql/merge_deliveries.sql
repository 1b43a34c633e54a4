-- All distinct standardized lines with their flags, and the file that first brought each.
-- uses: standardized_line_sources
SELECT invoice, stockcode, description, quantity, invoice_date, price, customer_id, country,
       coalesce(quantity < 0, false) AS is_return,
       description = 'Adjust Bad Debt' AS is_adjustment,
       coalesce(price = 0, false) AS is_zero_price,
       starts_with(description, '?') OR list_has_any(
           regexp_extract_all(description, '[\p{L}\p{N}]+'),
           ['Damage', 'Damages', 'Damaged', 'Wet', 'Rotting', 'Missing', 'Found']) AS has_suspicious_description,
       file_id AS first_file_id
FROM standardized_line_sources
QUALIFY row_number() OVER (
    PARTITION BY invoice, stockcode, description, quantity, invoice_date, price, customer_id, country
    ORDER BY delivered_at NULLS FIRST, file_id) = 1

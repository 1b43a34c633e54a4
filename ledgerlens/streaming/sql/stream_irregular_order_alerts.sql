-- One alert per line and rule that it meets.
-- uses: valued_lines
SELECT *
FROM (
    SELECT unnest([
               CASE WHEN price > 1000 AND is_return = 'f' AND is_zero_price = 'f' THEN 'high_price' END,
               CASE WHEN quantity > 1000 AND is_return = 'f' THEN 'bulk_quantity' END,
               CASE WHEN is_adjustment = 't' THEN 'bad_debt' END,
               CASE WHEN has_suspicious_description = 't' THEN 'suspicious_description' END]) AS alert_type,
           invoice, stockcode, description, quantity, invoice_date, price, customer_id, country,
           value::DECIMAL(38, 3) AS total_value
    FROM valued_lines
)
WHERE alert_type IS NOT NULL

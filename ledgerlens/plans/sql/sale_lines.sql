-- Ledger lines with all four flags false.
-- uses: valued_lines
SELECT *, if(customer_id = 'Guest', 'Guest', 'Registered') AS customer_type FROM valued_lines WHERE is_sale

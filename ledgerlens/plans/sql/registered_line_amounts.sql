-- Registered lines split into bought and returned amounts.
-- uses: valued_lines
SELECT invoice, stockcode, description, quantity, invoice_date, price, customer_id, country,
       CASE is_return WHEN 't' THEN true WHEN 'f' THEN false END AS is_return,
       if(is_return = 't', 0, quantity)::BIGINT AS purchase_quantity,
       if(is_return = 't', 0, value)::DECIMAL(38, 3) AS purchase_value,
       value::DECIMAL(38, 3) AS total_price,
       if(is_return = 't', abs(quantity::BIGINT), 0) AS return_qty
FROM valued_lines
WHERE customer_id <> 'Guest'

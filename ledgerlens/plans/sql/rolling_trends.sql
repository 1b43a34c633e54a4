-- The change of rolling spend and orders from line to line.
-- uses: rolling_lines
SELECT customer_id, invoice_date, visit_line, spend_trend, order_trend FROM rolling_lines

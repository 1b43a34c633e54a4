-- Each customer's lines in order.
-- uses: ordered_lines
SELECT customer_id, line_seq, invoice_date, invoice, stockcode, tenure_days, prev_purchase_date, days_since_prev
FROM ordered_lines

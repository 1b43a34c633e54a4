-- Each line labelled by the next.
-- uses: ordered_lines
SELECT customer_id, invoice_date, visit_line, invoice, stockcode, next_purchase_date, days_to_next, churn_label
FROM ordered_lines

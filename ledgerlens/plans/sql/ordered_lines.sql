-- Registered lines with their place among the customer's lines and the times around them.
-- uses: registered_line_amounts
SELECT *, (row_number() OVER (PARTITION BY customer_id, invoice_date ORDER BY line_seq))::INTEGER AS visit_line
FROM (
    SELECT *,
           row_number() OVER in_order AS line_seq,
           invoice IS DISTINCT FROM lag(invoice) OVER in_order AS starts_order,
           date_sub('day', min(invoice_date) OVER in_order, invoice_date) AS tenure_days,
           lag(invoice_date) OVER in_order AS prev_purchase_date,
           date_sub('day', prev_purchase_date, invoice_date) AS days_since_prev,
           lead(invoice_date) OVER in_order AS next_purchase_date,
           date_sub('day', invoice_date, next_purchase_date) AS days_to_next,
           coalesce(days_to_next > 90, true)::INTEGER AS churn_label
    FROM registered_line_amounts
    WINDOW in_order AS (
        PARTITION BY customer_id ORDER BY invoice_date, invoice, stockcode, description, quantity, price, country)
)

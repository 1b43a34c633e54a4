-- The training table per line, filled with 0 and narrowed.
-- uses: unfilled_line_features
SELECT customer_id, invoice_date, visit_line, coalesce(COLUMNS('_90d$|_trend$|_interval_'), 0)::FLOAT,
       churn_label::TINYINT AS churn_label
FROM unfilled_line_features

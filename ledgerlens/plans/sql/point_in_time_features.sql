-- The training table per visit. A visit's first line carries the trends and the gap since the visit before.
-- uses: unfilled_line_features, ordered_lines, visit_labels
SELECT customer_id, invoice_date, coalesce(COLUMNS('_90d$|_trend$'), 0),
       coalesce(avg(days_since_prev) OVER so_far, 0) AS purchase_interval_mean,
       coalesce(stddev_samp(days_since_prev) OVER so_far, 0) AS purchase_interval_std,
       CASE WHEN date_sub('day', invoice_date, (SELECT max(invoice_date) FROM ledger_export)) > 90
            THEN visit_churn_label END AS churn_label
FROM unfilled_line_features
JOIN ordered_lines USING (customer_id, invoice_date, visit_line)
JOIN visit_labels USING (customer_id, invoice_date)
WHERE visit_line = 1
WINDOW so_far AS (PARTITION BY customer_id ORDER BY invoice_date)

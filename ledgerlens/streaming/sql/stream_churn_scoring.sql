-- Each uploaded customer's score on their latest date, once all rows have arrived.
-- uses: usable_uploads, score_uploads
SELECT customer_id, row_count, invoice_date AS last_purchase_date, churn_risk_score,
       (churn_risk_score >= 0.6)::INTEGER AS at_risk
FROM (SELECT customer_id, count(*) AS row_count, max(invoice_date) AS invoice_date FROM usable_uploads GROUP BY ALL)
JOIN score_uploads USING (customer_id, invoice_date)

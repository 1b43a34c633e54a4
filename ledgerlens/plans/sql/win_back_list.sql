-- Customers whose latest score is at least 0.6, with their RFM.
-- uses: valid_scores, customer_rfm
SELECT customer_id, model_name, scored_at, churn_risk_score, frequency, monetary_value, recency
FROM valid_scores JOIN customer_rfm USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1
    AND churn_risk_score >= 0.6

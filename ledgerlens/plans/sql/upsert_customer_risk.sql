-- The latest score per model and customer.
-- uses: valid_scores
SELECT model_name, customer_id, score_id, scored_at, churn_risk_score, (churn_risk_score >= 0.6)::INTEGER AS at_risk
FROM valid_scores
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_name, customer_id ORDER BY scored_at DESC, score_id DESC) = 1

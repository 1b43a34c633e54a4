-- Log entries whose score is a probability.
SELECT * FROM score_log WHERE churn_risk_score BETWEEN 0 AND 1 AND NOT isnan(churn_risk_score)

-- The share of each model's scores on either side of 0.6.
-- uses: valid_scores
SELECT model_name, (churn_risk_score >= 0.6)::INTEGER AS at_risk, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS proportion
FROM valid_scores
GROUP BY model_name, at_risk

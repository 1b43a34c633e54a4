-- Every valid score with its model's 95th percentile.
-- uses: valid_scores
WITH cutoffs AS (
    SELECT model_name, list(churn_risk_score ORDER BY churn_risk_score) AS scores, 19 * (count(*) - 1) AS twentieths,
           scores[twentieths // 20 + 1] AS low, scores[(twentieths + 19) // 20 + 1] AS high,
           low + (high - low) * (twentieths % 20 / 20) AS cutoff
    FROM valid_scores
    GROUP BY model_name
)
SELECT score_id, model_name, customer_id, churn_risk_score, cutoff, (churn_risk_score >= cutoff)::INTEGER AS at_risk
FROM valid_scores JOIN cutoffs USING (model_name)

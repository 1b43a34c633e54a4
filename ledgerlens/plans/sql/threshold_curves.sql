-- Each model's counts at every distinct score.
-- uses: valid_scores
SELECT model_name, churn_risk_score AS threshold,
       (sum(sum(churn_label)) OVER downwards)::BIGINT AS hits,
       (sum(count(*)) OVER downwards)::BIGINT AS flagged_rows,
       (sum(sum(churn_label)) OVER model)::BIGINT AS positives,
       (sum(sum(1 - churn_label)) OVER model)::BIGINT AS negatives,
       hits / flagged_rows AS precision_value,
       hits / nullif(positives, 0) AS recall_value
FROM valid_scores
WHERE churn_label IN (0, 1)
GROUP BY model_name, churn_risk_score
WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY churn_risk_score DESC)

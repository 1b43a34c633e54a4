-- Each model's ROC area, from the mean ranks of its positives.
-- uses: valid_scores
SELECT model_name, count(*) FILTER (churn_label = 1) AS positives, count(*) FILTER (churn_label = 0) AS negatives,
       (sum(mean_rank * churn_label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT model_name, churn_label, (rank() OVER upwards + count(*) OVER upwards) / 2 AS mean_rank
    FROM valid_scores
    WHERE churn_label IN (0, 1)
    WINDOW upwards AS (PARTITION BY model_name ORDER BY churn_risk_score)
)
GROUP BY model_name

-- Each model's confusion matrix at 0.5 and 0.6.
-- uses: valid_scores
SELECT model_name, threshold,
       count(*) FILTER (churn_risk_score < threshold AND churn_label = 0) AS true_negatives,
       count(*) FILTER (churn_risk_score >= threshold AND churn_label = 0) AS false_positives,
       count(*) FILTER (churn_risk_score < threshold AND churn_label = 1) AS false_negatives,
       count(*) FILTER (churn_risk_score >= threshold AND churn_label = 1) AS true_positives
FROM (SELECT *, unnest([0.5, 0.6]::DOUBLE[]) AS threshold FROM valid_scores WHERE churn_label IN (0, 1))
GROUP BY model_name, threshold

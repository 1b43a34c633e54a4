-- Each model's ROC curve with its origin.
-- uses: threshold_curves
SELECT model_name, threshold, (flagged_rows - hits) / nullif(negatives, 0) AS false_positive_rate,
       recall_value AS true_positive_rate
FROM threshold_curves
UNION ALL
SELECT DISTINCT model_name, NULL, 0 / nullif(negatives, 0), 0 / nullif(positives, 0) FROM threshold_curves

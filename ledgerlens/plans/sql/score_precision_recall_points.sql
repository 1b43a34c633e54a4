-- Each model's precision and recall at every distinct score.
-- uses: threshold_curves
SELECT model_name, threshold, flagged_rows, precision_value, recall_value FROM threshold_curves

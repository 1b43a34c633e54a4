-- Each model's threshold with the recall nearest one half.
-- uses: threshold_curves
SELECT model_name, threshold, precision_value, recall_value
FROM threshold_curves
WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY abs(2 * hits - positives), threshold) = 1

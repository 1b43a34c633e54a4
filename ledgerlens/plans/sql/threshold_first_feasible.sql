-- Each model's lowest threshold with precision 0.2 and recall 0.5.
-- uses: threshold_curves
SELECT model_name, threshold, 5 * hits >= flagged_rows AND 2 * hits >= positives AS feasible,
       precision_value, recall_value
FROM threshold_curves
WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY feasible DESC, threshold) = 1

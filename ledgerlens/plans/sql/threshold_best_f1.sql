-- Each model's threshold of best F1 with precision 0.2 and recall 0.4.
-- uses: threshold_curves
SELECT model_name, coalesce(threshold, 0.5) AS threshold, threshold IS NOT NULL AS feasible,
       precision_value, recall_value, f1_value
FROM (SELECT DISTINCT model_name FROM threshold_curves)
LEFT JOIN (
    SELECT *, 2 * hits / (flagged_rows + positives) AS f1_value
    FROM threshold_curves
    WHERE 5 * hits >= flagged_rows AND 5 * hits >= 2 * positives
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1_value DESC, threshold) = 1
) USING (model_name)

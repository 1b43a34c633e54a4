-- Each model's measures per class and their means, at 0.5.
-- uses: score_confusion_counts
WITH classes AS (
    SELECT model_name, unnest(['0', '1']) AS class_name,
           unnest([true_negatives, true_positives]) AS correct,
           unnest([true_negatives + false_negatives, true_positives + false_positives]) AS predicted,
           unnest([true_negatives + false_positives, true_positives + false_negatives]) AS support
    FROM score_confusion_counts
    WHERE threshold = 0.5
), measured AS (
    SELECT model_name, class_name,
           coalesce(correct / nullif(predicted, 0), 0) AS precision_value,
           coalesce(correct / nullif(support, 0), 0) AS recall_value,
           coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0) AS f1_value,
           support, sum(correct) OVER model / sum(support) OVER model AS accuracy
    FROM classes
    WINDOW model AS (PARTITION BY model_name)
)
SELECT * FROM measured
UNION ALL
SELECT model_name, 'macro avg', avg(precision_value), avg(recall_value), avg(f1_value), sum(support)::BIGINT, accuracy
FROM measured GROUP BY model_name, accuracy
UNION ALL
SELECT model_name, 'weighted avg', sum(precision_value * support) / sum(support),
       sum(recall_value * support) / sum(support), sum(f1_value * support) / sum(support),
       sum(support)::BIGINT, accuracy
FROM measured GROUP BY model_name, accuracy

-- The population stability index of each upload feature, on bins between the deciles of its training values.
-- uses: upload_features
WITH feature_values AS (
    SELECT * FROM (
        UNPIVOT (
            SELECT true AS trained, * EXCLUDE (row_id) FROM deployed_training_rows
            UNION ALL BY NAME
            SELECT false AS trained, * EXCLUDE (customer_id, invoice_date) FROM upload_features
        ) ON COLUMNS(* EXCLUDE (trained)) INTO NAME feature_name VALUE value
    ) WHERE isfinite(value)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feature_name ORDER BY value) AS place,
           count(*) OVER (PARTITION BY feature_name) AS n
    FROM feature_values WHERE trained
), deciles AS (
    SELECT feature_name, list(DISTINCT value) AS edges FROM numbered
    WHERE list_contains(list_transform(range(1, 10), lambda k: (k * n + 9) // 10), place)
    GROUP BY feature_name
), bins AS (
    SELECT feature_name, len(list_filter(edges, lambda edge: edge < value)) AS bin,
           count(*) FILTER (trained) AS t_rows, count(*) FILTER (NOT trained) AS u_rows,
           sum(value) FILTER (trained) AS t_sum, sum(value) FILTER (NOT trained) AS u_sum
    FROM feature_values LEFT JOIN deciles USING (feature_name)
    GROUP BY feature_name, bin
), shares AS (
    SELECT *, greatest(t_rows / nullif(sum(t_rows) OVER (PARTITION BY feature_name), 0), 0.0001) AS t,
           greatest(u_rows / nullif(sum(u_rows) OVER (PARTITION BY feature_name), 0), 0.0001) AS u
    FROM bins
)
SELECT feature_name, coalesce(sum(t_rows), 0)::BIGINT AS training_count,
       coalesce(sum(u_rows), 0)::BIGINT AS upload_count,
       sum(t_sum) / sum(t_rows) AS training_mean, sum(u_sum) / sum(u_rows) AS upload_mean,
       if(training_count > 0 AND upload_count > 0, sum((u - t) * ln(u / t)), NULL) AS psi, psi > 0.25 AS drifted
FROM unnest(['category_diversity_90d', 'top_category_share_90d', 'avg_items_per_order_90d', 'avg_order_value_90d',
             'purchase_interval_mean', 'purchase_interval_std']) features(feature_name)
LEFT JOIN shares USING (feature_name)
GROUP BY feature_name

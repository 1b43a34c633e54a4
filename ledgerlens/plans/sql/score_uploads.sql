-- The deployed model's score of every upload, found by walking each tree from its root.
-- uses: upload_features
WITH RECURSIVE nodes AS (
    SELECT tree_id, unnest(nodes, recursive := true) FROM deployed_trees
), feature_values AS (
    UNPIVOT upload_features ON COLUMNS(* EXCLUDE (customer_id, invoice_date)) INTO NAME feature VALUE value
), walk AS (
    SELECT customer_id, invoice_date, unnest((SELECT list(tree_id) FROM deployed_trees)) AS tree_id, 0 AS node
    FROM upload_features
    UNION ALL
    SELECT customer_id, invoice_date, tree_id, if(value <= threshold, left_node, right_node)
    FROM walk JOIN nodes USING (tree_id, node) JOIN feature_values USING (customer_id, invoice_date, feature)
), scores AS (
    SELECT customer_id, invoice_date, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_id))) AS churn_risk_score
    FROM walk JOIN nodes USING (tree_id, node)
    GROUP BY customer_id, invoice_date
)
SELECT *, quantile_cont(churn_risk_score, 0.95) OVER () AS cutoff, (churn_risk_score >= cutoff)::INTEGER AS at_risk
FROM scores

-- The ten features and the label of every registered line, null where undefined.
-- uses: rolling_lines, rolling_category_mix, purchase_interval_stats, visit_labels
SELECT customer_id, invoice_date, visit_line, category_diversity_90d, top_category_share_90d,
       avg_items_per_order_90d, avg_order_value_90d, spend_trend, order_trend, return_ratio_90d,
       return_qty_ratio_90d, purchase_interval_mean, purchase_interval_std, churn_label
FROM rolling_lines
JOIN rolling_category_mix USING (customer_id, invoice_date)
JOIN visit_labels USING (customer_id, invoice_date)
JOIN purchase_interval_stats USING (customer_id)

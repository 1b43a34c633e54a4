-- Gaps between each customer's lines and visits.
-- uses: ordered_lines
SELECT customer_id,
       avg(days_since_prev) AS purchase_interval_mean,
       stddev_samp(days_since_prev) AS purchase_interval_std,
       avg(days_since_prev) FILTER (visit_line = 1) AS visit_interval_mean,
       stddev_samp(days_since_prev) FILTER (visit_line = 1) AS visit_interval_std
FROM ordered_lines
GROUP BY customer_id

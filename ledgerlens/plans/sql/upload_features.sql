-- The six features of the released model per uploaded customer and date.
-- uses: usable_uploads, description_categories
WITH ordered AS (
    SELECT customer_id, invoice_date, coalesce(broad_category, 'Others') AS category,
           greatest(quantity, 0) AS units, units * price::DECIMAL(24, 3) AS spend,
           (invoice IS DISTINCT FROM lag(invoice) OVER in_order)::INTEGER AS orders,
           invoice_date - lag(invoice_date) OVER in_order AS gap
    FROM usable_uploads LEFT JOIN description_categories USING (description)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY invoice_date, invoice)
), recent AS (
    SELECT visit.customer_id, visit.invoice_date, sum(units) AS units, sum(spend) AS spend, sum(orders) AS orders
    FROM (SELECT DISTINCT customer_id, invoice_date FROM ordered) visit
    LEFT JOIN ordered ON ordered.customer_id = visit.customer_id
        AND ordered.invoice_date BETWEEN visit.invoice_date - 90 AND visit.invoice_date - 1
    GROUP BY visit.customer_id, visit.invoice_date, category
), intervals AS (
    SELECT customer_id, avg(gap) AS mean, stddev_samp(gap) AS deviation FROM ordered GROUP BY customer_id
)
SELECT customer_id, invoice_date,
       (count(*) FILTER (units > 0))::DOUBLE AS category_diversity_90d,
       if(sum(units) > 0, max(units) / sum(units), 0) AS top_category_share_90d,
       if(sum(orders) > 0, sum(units) / sum(orders), 0) AS avg_items_per_order_90d,
       if(sum(orders) > 0, sum(spend) / sum(orders), 0) AS avg_order_value_90d,
       coalesce(any_value(mean), 0) AS purchase_interval_mean,
       coalesce(any_value(deviation), 0) AS purchase_interval_std
FROM recent JOIN intervals USING (customer_id)
GROUP BY customer_id, invoice_date

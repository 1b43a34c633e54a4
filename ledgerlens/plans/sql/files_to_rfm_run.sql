-- RFM of the registered customers in the raw and the delivered lines together.
-- uses: merge_deliveries
SELECT customer_id,
       count(DISTINCT invoice) FILTER (is_purchase) AS frequency,
       coalesce(sum(quantity * price::DECIMAL(24, 3)) FILTER (is_purchase), 0) AS monetary_value,
       date_sub('day', max(invoice_date), (SELECT max(invoice_date) FROM merge_deliveries)) AS recency,
       (date_sub('day', max(invoice_date), (SELECT max(invoice_date) FROM merge_deliveries)) > 180)::INTEGER AS churn
FROM (SELECT *, NOT (is_return OR is_zero_price OR has_suspicious_description) AS is_purchase FROM merge_deliveries)
WHERE invoice_date IS NOT NULL AND customer_id <> 'Guest'
GROUP BY customer_id
HAVING bool_or(is_purchase)

-- Every customer's purchases and last line, the guest account included.
-- uses: valued_lines
SELECT customer_id,
       count(DISTINCT invoice) FILTER (is_purchase) AS frequency,
       sum(value) FILTER (is_purchase) AS monetary_value,
       max(invoice_date) AS last_purchase_date,
       date_sub('day', last_purchase_date, max(last_purchase_date) OVER ()) AS recency,
       (recency > 180)::INTEGER AS churn
FROM valued_lines
GROUP BY customer_id

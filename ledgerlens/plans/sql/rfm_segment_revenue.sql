-- Customers and revenue per combination of RFM fifths.
-- uses: customer_rfm
SELECT recency_score, frequency_score, monetary_score, count(*) AS customer_count,
       sum(churn)::BIGINT AS churned_customers, sum(monetary_value) AS revenue,
       revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (
    SELECT churn, monetary_value,
           (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary_value) - 1) // count(*) OVER ())::INTEGER AS monetary_score
    FROM customer_rfm
)
GROUP BY recency_score, frequency_score, monetary_score

-- Active customers per month of first sale and months since.
-- uses: sale_lines
SELECT cohort_month, date_diff('month', cohort_month, invoice_date)::INTEGER AS months_later,
       count(DISTINCT customer_id) AS active_customers, sum(value) AS revenue,
       active_customers / first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_later)
           AS retention_rate
FROM (
    SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sale_lines
    WHERE customer_id <> 'Guest'
)
GROUP BY cohort_month, months_later

-- Each registered customer's last line and churn label.
-- uses: customer_activity
SELECT customer_id, last_purchase_date, recency AS days_since_last_purchase, churn
FROM customer_activity
WHERE customer_id <> 'Guest'

-- RFM of the registered customers with a purchase.
-- uses: customer_activity
SELECT * EXCLUDE (last_purchase_date) FROM customer_activity WHERE customer_id <> 'Guest' AND frequency > 0

-- The registered buyers once all lines have arrived.
-- uses: customer_activity
SELECT * FROM customer_activity WHERE customer_id <> 'Guest' AND frequency > 0

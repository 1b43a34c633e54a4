-- The ten registered customers with the most orders.
-- uses: customer_lifetime_value
SELECT (row_number() OVER (ORDER BY order_count DESC, customer_id))::INTEGER AS list_position,
       customer_id, revenue, order_count
FROM customer_lifetime_value
WHERE customer_id <> 'Guest'
QUALIFY list_position <= 10

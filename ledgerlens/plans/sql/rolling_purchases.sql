-- Orders, units and spend in the 90 days before each visit.
-- uses: rolling_lines
SELECT customer_id, invoice_date, orders_90d, units_90d, spend_90d, avg_items_per_order_90d, avg_order_value_90d
FROM rolling_lines
WHERE visit_line = 1

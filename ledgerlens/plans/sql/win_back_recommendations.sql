-- For each customer on the win-back list, the ten unbought partners of their products with the most shared orders.
-- uses: sale_lines, win_back_list, products_bought_together
WITH bought AS (
    SELECT DISTINCT customer_id, stockcode FROM sale_lines WHERE quantity > 0
), candidates AS (
    SELECT customer_id, partner_stockcode AS stockcode, sum(shared_orders)::BIGINT AS affinity
    FROM bought JOIN products_bought_together USING (stockcode)
    GROUP BY customer_id, partner_stockcode
)
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, stockcode))::INTEGER AS list_position,
       churn_risk_score, stockcode, affinity
FROM win_back_list
LEFT JOIN (SELECT * FROM candidates ANTI JOIN bought USING (customer_id, stockcode)) USING (customer_id)
QUALIFY list_position <= 10

-- The overview of the six sales reports, made from the complete clean lines.
-- uses: clean_transactions
WITH lines AS (
    SELECT *, quantity * price::DECIMAL(24, 3) AS value FROM clean_transactions WHERE COLUMNS(*) IS NOT NULL
), reports(report_name, subject, amount) AS (
    (SELECT 'top_product_by_month', stockcode, sum(value) FROM lines WHERE NOT is_return AND NOT is_zero_price
     GROUP BY month(invoice_date), stockcode, description
     QUALIFY sum(value) = max(sum(value)) OVER (PARTITION BY month(invoice_date)))
    UNION ALL
    (SELECT 'most_returned_products', stockcode, -sum(quantity)::BIGINT FROM lines WHERE is_return
     GROUP BY stockcode, description ORDER BY 3 DESC, stockcode LIMIT 10)
    UNION ALL
    (SELECT 'customers_by_country', country, count(DISTINCT customer_id) FROM lines WHERE customer_id <> 'Guest'
     GROUP BY country)
    UNION ALL
    (SELECT 'guest_orders_by_country', country, count(DISTINCT invoice) FROM lines WHERE customer_id = 'Guest'
     GROUP BY ROLLUP (country))
    UNION ALL
    (SELECT 'high_price_lines', invoice, value FROM lines WHERE price > 1000 AND NOT is_return
     ORDER BY price DESC, invoice, stockcode, description, quantity LIMIT 20)
    UNION ALL
    (SELECT 'bulk_quantity_lines', invoice, value FROM lines WHERE quantity > 1000
     ORDER BY quantity DESC, invoice, stockcode, description, price LIMIT 20)
)
SELECT report_name, subject, amount::DECIMAL(38, 3) AS amount FROM reports

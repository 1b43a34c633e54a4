-- Every return with the same registered customer's latest sale of the product up to then.
-- uses: sale_lines
WITH paired AS (
    SELECT back.invoice, back.stockcode, back.description, back.quantity, back.invoice_date, back.price,
           back.customer_id, back.country,
           (abs(back.quantity::BIGINT) * back.price::DECIMAL(18, 3))::DECIMAL(38, 3) AS refund_value,
           max({'sold_at': sold.invoice_date, 'invoice': sold.invoice, 'quantity': sold.quantity, 'price': sold.price,
                'country': sold.country, 'value': sold.value}) FILTER (sold.invoice IS NOT NULL) AS sale
    FROM ledger_export back
    LEFT JOIN (SELECT * FROM sale_lines WHERE quantity > 0 AND customer_id <> 'Guest') sold
        ON sold.customer_id = back.customer_id AND sold.stockcode = back.stockcode
        AND sold.description = back.description AND sold.invoice_date <= back.invoice_date
    WHERE back.is_return = 't'
    GROUP BY ALL
)
SELECT * EXCLUDE (sale), sale.invoice AS sale_invoice, sale.sold_at AS sale_date, sale.quantity AS sale_quantity,
       sale.price AS sale_price, date_sub('day', sale.sold_at, invoice_date) AS days_to_return,
       (sale.value - sum(refund_value) OVER (PARTITION BY customer_id, stockcode, description, sale))::DECIMAL(38, 3)
           AS sale_net_revenue
FROM paired

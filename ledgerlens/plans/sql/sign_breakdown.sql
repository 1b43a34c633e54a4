-- Negative and zero quantities and prices.
SELECT column_name, sign_class, count(*) AS line_count,
       (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS nonpositive_lines
FROM (
    SELECT 'quantity' AS column_name, if(quantity < 0, 'Negative (Return)', 'Zero (Invalid)') AS sign_class
    FROM ledger_export WHERE quantity <= 0
    UNION ALL
    SELECT 'price', if(price < 0, 'Negative', 'Zero') FROM ledger_export WHERE price <= 0
)
GROUP BY column_name, sign_class

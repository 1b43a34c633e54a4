-- Ledger lines with their value, and whether they are sales and RFM purchases.
SELECT *,
       quantity * price::DECIMAL(24, 3) AS value,
       is_return = 'f' AND is_zero_price = 'f' AND has_suspicious_description = 'f' AS is_purchase,
       is_purchase AND is_adjustment = 'f' AS is_sale
FROM ledger_export

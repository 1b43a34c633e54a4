-- Each registered customer's spells once all lines have arrived.
-- uses: ordered_lines
SELECT customer_id, min(invoice_date) AS spell_start, max(invoice_date) AS spell_end, count(*) AS line_count,
       sum(total_price) AS net_value,
       (SELECT max(invoice_date) FROM ledger_export) >= max(invoice_date) + INTERVAL 91 DAYS AS churned
FROM (
    SELECT *, count(*) FILTER (days_since_prev >= 91) OVER (PARTITION BY customer_id ORDER BY line_seq) AS spell
    FROM ordered_lines
)
GROUP BY customer_id, spell

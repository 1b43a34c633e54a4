-- Each visit with the labels of its first and of its last line.
-- uses: ordered_lines
SELECT customer_id, invoice_date, count(*) AS line_count,
       last(days_to_next ORDER BY visit_line) AS days_to_next_visit,
       first(churn_label ORDER BY visit_line) AS churn_label,
       last(churn_label ORDER BY visit_line) AS visit_churn_label
FROM ordered_lines
GROUP BY customer_id, invoice_date

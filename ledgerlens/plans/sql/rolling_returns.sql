-- Return ratios in the 90 days before each visit.
-- uses: rolling_lines
SELECT customer_id, invoice_date, return_ratio_90d, return_qty_ratio_90d FROM rolling_lines WHERE visit_line = 1

-- Every ledger line once under its year and once under 'all'.
-- uses: valued_lines
SELECT *, unnest([year(invoice_date)::VARCHAR, 'all']) AS year_label FROM valued_lines

-- Once all lines have arrived, the grown table is the clean table.
-- uses: clean_transactions
SELECT * FROM clean_transactions

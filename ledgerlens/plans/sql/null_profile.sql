-- Filled and missing values per raw column.
SELECT column_name, total_rows, filled_rows, total_rows - filled_rows AS missing_rows
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM invoice_lines)
UNPIVOT (filled_rows FOR column_name IN
         (invoice, stockcode, description, quantity, invoice_date, price, customer_id, country))

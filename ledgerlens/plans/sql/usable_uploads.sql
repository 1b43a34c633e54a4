-- Upload rows that can be scored, with a typed date.
SELECT * REPLACE (try_cast(invoice_date AS DATE) AS invoice_date)
FROM scoring_uploads
WHERE customer_id <> 'Guest' AND invoice IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_cast(invoice_date AS DATE) >= DATE '0001-01-01'

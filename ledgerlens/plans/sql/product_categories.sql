-- The ledger's descriptions with their categories.
-- uses: description_categories
SELECT description, matched_keyword, broad_category, count(*) AS line_count
FROM ledger_export JOIN description_categories USING (description)
GROUP BY ALL

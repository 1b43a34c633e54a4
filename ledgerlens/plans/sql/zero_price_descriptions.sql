-- Descriptions on lines priced at zero.
SELECT description, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS line_share
FROM ledger_export
WHERE price = 0
GROUP BY description

-- Per flag, how it decodes and how often its rule disagrees.
SELECT flag_name,
       count(*) FILTER (spelling = 't') AS true_lines,
       count(*) FILTER (spelling = 'f') AS false_lines,
       count(rule) FILTER (spelling IS NULL OR spelling NOT IN ('t', 'f')) AS undecoded_lines,
       count(*) FILTER (spelling = if(rule, 'f', 't')) AS contradicted_lines
FROM (VALUES ('is_return'), ('is_adjustment'), ('is_zero_price'), ('has_suspicious_description')) flags(flag_name)
LEFT JOIN (
    SELECT 'is_return' AS flag_name, is_return AS spelling, quantity < 0 AS rule FROM ledger_export
    UNION ALL
    SELECT 'is_adjustment', is_adjustment, description = 'Adjust Bad Debt' FROM ledger_export
    UNION ALL
    SELECT 'is_zero_price', is_zero_price, price = 0 FROM ledger_export
    UNION ALL
    SELECT 'has_suspicious_description', has_suspicious_description,
           starts_with(description, '?') OR list_has_any(
               regexp_extract_all(description, '[\p{L}\p{N}]+'),
               ['Damage', 'Damages', 'Damaged', 'Wet', 'Rotting', 'Missing', 'Found'])
    FROM ledger_export
) USING (flag_name)
GROUP BY flag_name

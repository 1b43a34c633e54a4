-- The clean lines with their flags spelt t and f.
-- uses: clean_transactions
SELECT * REPLACE (
    if(is_return, 't', 'f') AS is_return,
    if(is_adjustment, 't', 'f') AS is_adjustment,
    if(is_zero_price, 't', 'f') AS is_zero_price,
    if(has_suspicious_description, 't', 'f') AS has_suspicious_description)
FROM clean_transactions

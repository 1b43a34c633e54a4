-- The first keyword and the category of every description in the ledger or the uploads.
WITH keywords AS (
    SELECT keyword, arg_max(category, entry_no) AS category
    FROM category_keywords
    WHERE regexp_full_match(keyword, '[A-Z][a-z]+')
    GROUP BY keyword
), descriptions AS (
    SELECT description, regexp_extract_all(description, '[\p{L}\p{N}_]+') AS tokens
    FROM (SELECT description FROM ledger_export UNION SELECT description FROM scoring_uploads)
), first_matches AS (
    SELECT description, keyword, category
    FROM (SELECT description, unnest(tokens) AS keyword, generate_subscripts(tokens, 1) AS place FROM descriptions)
    JOIN keywords USING (keyword)
    QUALIFY row_number() OVER (PARTITION BY description ORDER BY place) = 1
)
SELECT description, keyword AS matched_keyword,
       if(description = 'Unknown', 'Others', coalesce(category, 'Others')) AS broad_category
FROM descriptions LEFT JOIN first_matches USING (description)

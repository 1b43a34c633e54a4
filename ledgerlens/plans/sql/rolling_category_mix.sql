-- The spread over categories in the 90 days before each visit.
-- uses: registered_line_amounts, description_categories
WITH bought AS (
    SELECT customer_id, invoice_date, broad_category, sum(purchase_quantity) AS units
    FROM registered_line_amounts JOIN description_categories USING (description)
    GROUP BY ALL
), recent AS (
    SELECT visit.customer_id, visit.invoice_date, sum(bought.units) AS units
    FROM (SELECT DISTINCT customer_id, invoice_date FROM bought) visit
    LEFT JOIN bought ON bought.customer_id = visit.customer_id
        AND bought.invoice_date >= visit.invoice_date - INTERVAL 90 DAYS AND bought.invoice_date < visit.invoice_date
    GROUP BY visit.customer_id, visit.invoice_date, bought.broad_category
)
SELECT customer_id, invoice_date, (count(*) FILTER (units > 0))::DOUBLE AS category_diversity_90d,
       if(sum(units) > 0, max(units) / sum(units), 0) AS top_category_share_90d
FROM recent
GROUP BY customer_id, invoice_date

-- The executive summary per year and overall.
-- uses: lines_per_period
WITH totals AS (
    SELECT year_label,
           coalesce(sum(value) FILTER (is_sale), 0) AS total_revenue,
           count(DISTINCT invoice) FILTER (is_sale) AS order_count,
           count(DISTINCT country) FILTER (is_sale) AS country_count,
           count(DISTINCT invoice) FILTER (customer_id = 'Guest') AS guest_orders,
           coalesce(sum(value) FILTER (is_sale AND customer_id = 'Guest'), 0) / nullif(total_revenue, 0)
               AS guest_revenue_share
    FROM lines_per_period FULL JOIN (VALUES ('all')) overall(year_label) USING (year_label)
    GROUP BY year_label
)
SELECT *,
       (SELECT month(invoice_date)::INTEGER FROM lines_per_period WHERE is_sale AND year_label = totals.year_label
        GROUP BY 1 ORDER BY sum(value) DESC, 1 LIMIT 1) AS best_month,
       (SELECT country FROM lines_per_period WHERE is_sale AND year_label = totals.year_label
        GROUP BY 1 ORDER BY sum(value) DESC, 1 LIMIT 1) AS top_country
FROM totals

-- The sales performance figures per year and overall.
-- uses: lines_per_period
WITH sold AS (
    SELECT * FROM lines_per_period WHERE is_sale
), units AS (
    SELECT year_label, sum(quantity)::BIGINT AS units_sold FROM sold GROUP BY year_label
), peaks AS (
    SELECT year_label, hour(invoice_date)::INTEGER AS peak_hour FROM sold GROUP BY year_label, peak_hour
    QUALIFY row_number() OVER (PARTITION BY year_label ORDER BY sum(value) DESC, peak_hour) = 1
), weeks AS (
    SELECT year_label, avg(orders) AS avg_weekly_orders
    FROM (SELECT year_label, count(DISTINCT invoice) AS orders FROM sold
          GROUP BY year_label, date_trunc('week', invoice_date))
    GROUP BY year_label
), regulars AS (
    SELECT year_label, customer_id AS top_customer_id, count(DISTINCT invoice) AS top_customer_orders
    FROM sold WHERE customer_id <> 'Guest' GROUP BY year_label, customer_id
    QUALIFY row_number() OVER (PARTITION BY year_label ORDER BY top_customer_orders DESC, customer_id) = 1
)
SELECT * FROM units JOIN peaks USING (year_label) JOIN weeks USING (year_label) LEFT JOIN regulars USING (year_label)

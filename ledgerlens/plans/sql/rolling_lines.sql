-- Every registered line with the totals of the 90 days before it and their change from the line before.
-- uses: ordered_lines
SELECT *,
       coalesce(units_90d / nullif(orders_90d, 0), 0) AS avg_items_per_order_90d,
       coalesce(spend_90d / nullif(orders_90d, 0), 0) AS avg_order_value_90d,
       (spend_90d - lag(spend_90d) OVER in_order) / (lag(spend_90d) OVER in_order + 1e-9) AS spend_trend,
       (orders_90d - lag(orders_90d) OVER in_order) / (lag(orders_90d) OVER in_order + 1e-9) AS order_trend
FROM (
    SELECT customer_id, invoice_date, visit_line,
           (sum(starts_order::INTEGER) OVER recent)::BIGINT AS orders_90d,
           (sum(purchase_quantity) OVER recent)::BIGINT AS units_90d,
           sum(purchase_value) OVER recent AS spend_90d,
           avg(if(is_return, 1, 0)) OVER recent AS return_ratio_90d,
           sum(return_qty) OVER recent / (units_90d + 1e-9) AS return_qty_ratio_90d
    FROM ordered_lines
    WINDOW recent AS (PARTITION BY customer_id ORDER BY invoice_date
                      RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY invoice_date, visit_line)

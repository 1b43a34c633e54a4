-- Units bought per visit in each standard category.
-- uses: registered_line_amounts, description_categories
SELECT customer_id, invoice_date,
       sum(if(broad_category = 'Home', purchase_quantity, 0))::BIGINT AS home_units,
       sum(if(broad_category = 'Kitchen', purchase_quantity, 0))::BIGINT AS kitchen_units,
       sum(if(broad_category = 'Stationery', purchase_quantity, 0))::BIGINT AS stationery_units,
       sum(if(broad_category = 'Holiday', purchase_quantity, 0))::BIGINT AS holiday_units,
       sum(if(broad_category = 'Fashion', purchase_quantity, 0))::BIGINT AS fashion_units,
       sum(if(broad_category = 'Toys', purchase_quantity, 0))::BIGINT AS toys_units,
       sum(if(broad_category = 'Garden', purchase_quantity, 0))::BIGINT AS garden_units,
       sum(if(broad_category = 'Bath', purchase_quantity, 0))::BIGINT AS bath_units,
       sum(if(broad_category = 'Jewelry', purchase_quantity, 0))::BIGINT AS jewelry_units,
       sum(purchase_quantity)::BIGINT - home_units - kitchen_units - stationery_units - holiday_units
           - fashion_units - toys_units - garden_units - bath_units - jewelry_units AS others_units
FROM registered_line_amounts JOIN description_categories USING (description)
GROUP BY customer_id, invoice_date

-- Feed 4 as canonical records.
SELECT p.order_id, p.order_created_date, p.order_completion_date, p.order_status, p.craftsman_id, p.craftsman_name, p.craftsman_address, p.craftsman_birthday, p.craftsman_email, p.product_id, p.product_name, p.product_description, p.product_type, p.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_products_orders p
    JOIN external_customers c ON p.customer_id = c.customer_id

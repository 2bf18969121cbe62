-- Consolidated records missing a natural-key part, with the first missing one.
WITH consolidated AS (
    SELECT order_id, order_created_date, order_completion_date, order_status, craftsman_id, craftsman_name, craftsman_address, craftsman_birthday, craftsman_email, product_id, product_name, product_description, product_type, product_price, customer_id, customer_name, customer_address, customer_birthday, customer_email FROM craft_market_wide
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, m.craftsman_id, m.craftsman_name, m.craftsman_address, m.craftsman_birthday, m.craftsman_email, m.product_id, m.product_name, m.product_description, m.product_type, m.product_price, o.customer_id, o.customer_name, o.customer_address, o.customer_birthday, o.customer_email
    FROM craft_market_orders_customers o
    JOIN craft_market_masters_products m ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id
    UNION
    SELECT o.order_id, o.order_created_date, o.order_completion_date, o.order_status, k.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email, o.product_id, o.product_name, o.product_description, o.product_type, o.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_market_orders o
    JOIN craft_market_craftsmans k ON o.craftsman_id = k.craftsman_id
    JOIN craft_market_customers c ON o.customer_id = c.customer_id
    UNION
    SELECT p.order_id, p.order_created_date, p.order_completion_date, p.order_status, p.craftsman_id, p.craftsman_name, p.craftsman_address, p.craftsman_birthday, p.craftsman_email, p.product_id, p.product_name, p.product_description, p.product_type, p.product_price, c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email
    FROM craft_products_orders p
    JOIN external_customers c ON p.customer_id = c.customer_id
)
SELECT *, CASE WHEN craftsman_name IS NULL THEN 'craftsman_name' WHEN craftsman_email IS NULL THEN 'craftsman_email' WHEN customer_name IS NULL THEN 'customer_name' WHEN customer_email IS NULL THEN 'customer_email' WHEN product_name IS NULL THEN 'product_name' WHEN product_description IS NULL THEN 'product_description' WHEN product_price IS NULL THEN 'product_price' WHEN order_created_date IS NULL THEN 'order_created_date' END AS reason FROM consolidated
WHERE craftsman_name IS NULL OR craftsman_email IS NULL OR customer_name IS NULL OR customer_email IS NULL OR product_name IS NULL OR product_description IS NULL OR product_price IS NULL OR order_created_date IS NULL

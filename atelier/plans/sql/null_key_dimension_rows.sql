-- Dimension rows with a NULL natural-key part.
SELECT 'd_craftsman' AS table_name, d.craftsman_id AS row_id, EXISTS (SELECT 1 FROM f_order f WHERE f.craftsman_id = d.craftsman_id) AS referenced
FROM d_craftsman d WHERE d.craftsman_name IS NULL OR d.craftsman_email IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, d.customer_id AS row_id, EXISTS (SELECT 1 FROM f_order f WHERE f.customer_id = d.customer_id) AS referenced
FROM d_customer d WHERE d.customer_name IS NULL OR d.customer_email IS NULL
UNION ALL
SELECT 'd_product' AS table_name, d.product_id AS row_id, EXISTS (SELECT 1 FROM f_order f WHERE f.product_id = d.product_id) AS referenced
FROM d_product d WHERE d.product_name IS NULL OR d.product_description IS NULL OR d.product_price IS NULL

-- Ids and natural keys held by two or more warehouse rows.
SELECT 'd_craftsman' AS table_name, 'id' AS kind, [CAST(craftsman_id AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM d_craftsman WHERE craftsman_id IS NOT NULL
GROUP BY craftsman_id HAVING count(*) >= 2
UNION ALL
SELECT 'd_craftsman' AS table_name, 'natural' AS kind, [CAST(craftsman_name AS VARCHAR), CAST(craftsman_email AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM d_craftsman WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL
GROUP BY craftsman_name, craftsman_email HAVING count(*) >= 2
UNION ALL
SELECT 'd_product' AS table_name, 'id' AS kind, [CAST(product_id AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM d_product WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 2
UNION ALL
SELECT 'd_product' AS table_name, 'natural' AS kind, [CAST(product_name AS VARCHAR), CAST(product_description AS VARCHAR), CAST(product_price AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM d_product WHERE product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL
GROUP BY product_name, product_description, product_price HAVING count(*) >= 2
UNION ALL
SELECT 'd_customer' AS table_name, 'id' AS kind, [CAST(customer_id AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM d_customer WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2
UNION ALL
SELECT 'd_customer' AS table_name, 'natural' AS kind, [CAST(customer_name AS VARCHAR), CAST(customer_email AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM d_customer WHERE customer_name IS NOT NULL AND customer_email IS NOT NULL
GROUP BY customer_name, customer_email HAVING count(*) >= 2
UNION ALL
SELECT 'f_order' AS table_name, 'id' AS kind, [CAST(order_id AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM f_order WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) >= 2
UNION ALL
SELECT 'f_order' AS table_name, 'natural' AS kind, [CAST(product_id AS VARCHAR), CAST(craftsman_id AS VARCHAR), CAST(customer_id AS VARCHAR), CAST(order_created_date AS VARCHAR)] AS key_parts, CAST(count(*) AS BIGINT) AS rows
FROM f_order WHERE product_id IS NOT NULL AND craftsman_id IS NOT NULL AND customer_id IS NOT NULL AND order_created_date IS NOT NULL
GROUP BY product_id, craftsman_id, customer_id, order_created_date HAVING count(*) >= 2

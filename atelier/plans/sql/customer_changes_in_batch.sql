-- Customers whose address or birthday the batch changes.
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
),
loadable AS (
    SELECT * FROM consolidated WHERE craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND customer_name IS NOT NULL AND customer_email IS NOT NULL AND product_name IS NOT NULL AND product_description IS NOT NULL AND product_price IS NOT NULL AND order_created_date IS NOT NULL
),
d_customer_batch AS (
    SELECT DISTINCT customer_name, customer_email, customer_address, customer_birthday FROM loadable
),
d_customer_win AS (
    SELECT customer_name, customer_email, customer_address, customer_birthday FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_name, customer_email ORDER BY customer_address DESC NULLS LAST, customer_birthday DESC NULLS LAST) AS rn FROM d_customer_batch
    ) WHERE rn = 1
),
d_customer_merged AS (
    SELECT t.customer_id, t.customer_name, CASE WHEN w.customer_name IS NOT NULL THEN w.customer_address ELSE t.customer_address END AS customer_address, CASE WHEN w.customer_name IS NOT NULL THEN w.customer_birthday ELSE t.customer_birthday END AS customer_birthday, t.customer_email, CASE WHEN w.customer_name IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_customer t LEFT JOIN d_customer_win w ON t.customer_name = w.customer_name AND t.customer_email = w.customer_email
    UNION ALL
    SELECT CAST((SELECT coalesce(max(customer_id), 0) FROM d_customer) + row_number() OVER (ORDER BY w.customer_name, w.customer_email) AS BIGINT) AS customer_id, w.customer_name, w.customer_address, w.customer_birthday, w.customer_email, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS load_dttm
    FROM d_customer_win w
    WHERE NOT EXISTS (SELECT 1 FROM d_customer t WHERE t.customer_name = w.customer_name AND t.customer_email = w.customer_email)
)
SELECT t.customer_id, t.customer_address AS old_address, w.customer_address AS new_address,
       t.customer_birthday AS old_birthday, w.customer_birthday AS new_birthday
FROM d_customer t JOIN d_customer_win w ON t.customer_name = w.customer_name AND t.customer_email = w.customer_email
WHERE t.customer_address IS DISTINCT FROM w.customer_address OR t.customer_birthday IS DISTINCT FROM w.customer_birthday

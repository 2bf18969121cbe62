-- The d_craftsman table after a type-1 upsert of the batch at 2027-01-01.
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
d_craftsman_batch AS (
    SELECT DISTINCT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM loadable
),
d_craftsman_win AS (
    SELECT craftsman_name, craftsman_email, craftsman_address, craftsman_birthday FROM (
        SELECT *, row_number() OVER (PARTITION BY craftsman_name, craftsman_email ORDER BY craftsman_address DESC NULLS LAST, craftsman_birthday DESC NULLS LAST) AS rn FROM d_craftsman_batch
    ) WHERE rn = 1
),
d_craftsman_merged AS (
    SELECT t.craftsman_id, t.craftsman_name, CASE WHEN w.craftsman_name IS NOT NULL THEN w.craftsman_address ELSE t.craftsman_address END AS craftsman_address, CASE WHEN w.craftsman_name IS NOT NULL THEN w.craftsman_birthday ELSE t.craftsman_birthday END AS craftsman_birthday, t.craftsman_email, CASE WHEN w.craftsman_name IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_craftsman t LEFT JOIN d_craftsman_win w ON t.craftsman_name = w.craftsman_name AND t.craftsman_email = w.craftsman_email
    UNION ALL
    SELECT CAST((SELECT coalesce(max(craftsman_id), 0) FROM d_craftsman) + row_number() OVER (ORDER BY w.craftsman_name, w.craftsman_email) AS BIGINT) AS craftsman_id, w.craftsman_name, w.craftsman_address, w.craftsman_birthday, w.craftsman_email, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS load_dttm
    FROM d_craftsman_win w
    WHERE NOT EXISTS (SELECT 1 FROM d_craftsman t WHERE t.craftsman_name = w.craftsman_name AND t.craftsman_email = w.craftsman_email)
)
SELECT * REPLACE (timezone('UTC', load_dttm) AS load_dttm) FROM d_craftsman_merged

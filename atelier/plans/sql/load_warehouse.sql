-- Every fact row after loading the feeds at 2027-01-01, with natural attributes.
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
),
d_product_batch AS (
    SELECT DISTINCT product_name, product_description, product_price, product_type FROM loadable
),
d_product_win AS (
    SELECT product_name, product_description, product_price, product_type FROM (
        SELECT *, row_number() OVER (PARTITION BY product_name, product_description, product_price ORDER BY product_type DESC NULLS LAST) AS rn FROM d_product_batch
    ) WHERE rn = 1
),
d_product_merged AS (
    SELECT t.product_id, t.product_name, t.product_description, CASE WHEN w.product_name IS NOT NULL THEN w.product_type ELSE t.product_type END AS product_type, t.product_price, CASE WHEN w.product_name IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM d_product t LEFT JOIN d_product_win w ON t.product_name = w.product_name AND t.product_description = w.product_description AND t.product_price = w.product_price
    UNION ALL
    SELECT CAST((SELECT coalesce(max(product_id), 0) FROM d_product) + row_number() OVER (ORDER BY w.product_name, w.product_description, w.product_price) AS BIGINT) AS product_id, w.product_name, w.product_description, w.product_type, w.product_price, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS load_dttm
    FROM d_product_win w
    WHERE NOT EXISTS (SELECT 1 FROM d_product t WHERE t.product_name = w.product_name AND t.product_description = w.product_description AND t.product_price = w.product_price)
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
),
keyed AS (
    SELECT p.product_id, k.craftsman_id, c.customer_id, l.order_created_date, l.order_completion_date, l.order_status
    FROM loadable l
    JOIN d_craftsman_merged k ON k.craftsman_name = l.craftsman_name AND k.craftsman_email = l.craftsman_email
    JOIN d_customer_merged c ON c.customer_name = l.customer_name AND c.customer_email = l.customer_email
    JOIN d_product_merged p ON p.product_name = l.product_name AND p.product_description = l.product_description
                           AND p.product_price = l.product_price
),
fact_win AS (
    SELECT product_id, craftsman_id, customer_id, order_created_date, order_completion_date, order_status FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, craftsman_id, customer_id, order_created_date
                                     ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
        FROM keyed
    ) WHERE rn = 1
),
fact_merged AS (
    SELECT t.order_id, t.product_id, t.craftsman_id, t.customer_id, t.order_created_date,
           CASE WHEN w.product_id IS NOT NULL THEN w.order_completion_date ELSE t.order_completion_date END AS order_completion_date,
           CASE WHEN w.product_id IS NOT NULL THEN w.order_status ELSE t.order_status END AS order_status,
           CASE WHEN w.product_id IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE t.load_dttm END AS load_dttm
    FROM f_order t LEFT JOIN fact_win w
      ON t.product_id = w.product_id AND t.craftsman_id = w.craftsman_id AND t.customer_id = w.customer_id
     AND t.order_created_date = w.order_created_date
    UNION ALL
    SELECT CAST((SELECT coalesce(max(order_id), 0) FROM f_order)
                + row_number() OVER (ORDER BY w.product_id, w.craftsman_id, w.customer_id, w.order_created_date) AS BIGINT),
           w.product_id, w.craftsman_id, w.customer_id, w.order_created_date, w.order_completion_date, w.order_status,
           TIMESTAMPTZ '2027-01-01 00:00:00+00'
    FROM fact_win w
    WHERE NOT EXISTS (SELECT 1 FROM f_order t WHERE t.product_id = w.product_id AND t.craftsman_id = w.craftsman_id
                      AND t.customer_id = w.customer_id AND t.order_created_date = w.order_created_date)
)
SELECT f.order_id, c.customer_name, c.customer_email, k.craftsman_name, k.craftsman_email,
       p.product_name, p.product_description, p.product_price, p.product_type,
       f.order_created_date, f.order_completion_date, f.order_status, timezone('UTC', f.load_dttm) AS load_dttm
FROM fact_merged f
LEFT JOIN d_customer_merged c ON c.customer_id = f.customer_id
LEFT JOIN d_craftsman_merged k ON k.craftsman_id = f.craftsman_id
LEFT JOIN d_product_merged p ON p.product_id = f.product_id

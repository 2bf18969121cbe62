-- Orders per customer, month and product type.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, f.product_id, p.product_price, p.product_type,
           f.order_status, f.order_created_date, f.order_completion_date,
           CASE WHEN f.order_completion_date > f.order_created_date
                THEN CAST(f.order_completion_date - f.order_created_date AS INTEGER) END AS lead_time_days,
           CAST(date_trunc('month', f.order_created_date) AS DATE) AS report_period
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    WHERE f.order_created_date IS NOT NULL
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
      AND c.customer_name IS NOT NULL AND c.customer_address IS NOT NULL
      AND c.customer_birthday IS NOT NULL AND c.customer_email IS NOT NULL
)
SELECT customer_id, report_period, product_type, CAST(count(*) AS BIGINT) AS orders
FROM detail GROUP BY customer_id, report_period, product_type

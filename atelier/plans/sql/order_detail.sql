-- One reportable row per fact row.
WITH detail AS (
    SELECT f.order_id, f.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email, f.craftsman_id, f.product_id, p.product_price, p.product_type,
           f.order_status, f.order_created_date, f.order_completion_date,
           CASE WHEN f.order_completion_date > f.order_created_date
                THEN CAST(f.order_completion_date - f.order_created_date AS INTEGER) END AS lead_time_days,
           CAST(date_trunc('month', f.order_created_date) AS DATE) AS report_period
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    WHERE f.order_created_date IS NOT NULL
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
)
SELECT order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email, craftsman_id,
       product_id, product_price, product_type, order_created_date, order_completion_date, order_status,
       lead_time_days, report_period
FROM detail

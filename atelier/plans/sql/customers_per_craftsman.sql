-- Distinct customers, orders and order share per craftsman.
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
)
SELECT craftsman_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM detail) AS share_of_orders
FROM detail GROUP BY craftsman_id

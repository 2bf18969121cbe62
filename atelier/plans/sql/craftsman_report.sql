-- Per craftsman and month: 90/10 earnings split, orders, distinct customers, average price,
-- median lead time (half to even), favourite category (ties smallest, NULL last), status counts.
WITH detail AS (
    SELECT f.order_id, f.customer_id, f.craftsman_id, p.product_price, p.product_type, f.order_status,
           CASE WHEN f.order_completion_date > f.order_created_date
                THEN CAST(f.order_completion_date - f.order_created_date AS INTEGER) END AS lead_time_days,
           CAST(date_trunc('month', f.order_created_date) AS DATE) AS report_period
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    WHERE f.order_created_date IS NOT NULL
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
),
monthly AS (
    SELECT craftsman_id, report_period,
           coalesce(CAST(round(sum(product_price) * 100) AS BIGINT), 0) AS cents,
           greatest(count(product_price), 1) AS priced, count(*) AS n,
           count(DISTINCT customer_id) AS customers,
           quantile_cont(lead_time_days, 0.5) AS median_raw,
           count(*) FILTER (WHERE order_status = 'created') AS c_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS c_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS c_done,
           count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
    FROM detail GROUP BY craftsman_id, report_period
),
categories AS (
    SELECT craftsman_id, report_period, product_type,
           row_number() OVER (PARTITION BY craftsman_id, report_period
                              ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM detail GROUP BY craftsman_id, report_period, product_type
)
SELECT m.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email,
       CAST((m.cents - (m.cents + 5) // 10) * 0.01 AS DECIMAL(15,2)) AS craftsman_income_month,
       CAST(((m.cents + 5) // 10) * 0.01 AS DECIMAL(15,2)) AS platform_income_month,
       CAST(m.n AS BIGINT) AS count_month_orders,
       CAST(m.customers AS BIGINT) AS count_month_customers,
       CAST(((2 * m.cents + m.priced) // (2 * m.priced)) * 0.01 AS DECIMAL(10,2)) AS avg_month_price_order,
       CAST(round_even(m.median_raw, 0) AS SMALLINT) AS median_month_order_lead_time_days,
       t.product_type AS top_month_product_category,
       CAST(m.c_created AS BIGINT) AS count_month_order_created,
       CAST(m.c_in_progress AS BIGINT) AS count_month_order_in_progress,
       CAST(m.c_delivery AS BIGINT) AS count_month_order_delivery,
       CAST(m.c_done AS BIGINT) AS count_month_order_done,
       CAST(m.c_not_done AS BIGINT) AS count_month_order_not_done,
       m.report_period
FROM monthly m
JOIN d_craftsman k ON k.craftsman_id = m.craftsman_id
JOIN categories t ON t.craftsman_id = m.craftsman_id AND t.report_period = m.report_period AND t.rn = 1

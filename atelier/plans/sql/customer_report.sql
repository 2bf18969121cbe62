-- The monthly customer report, stated directly in SQL over the star schema.
-- Ids are the dense rank of (customer_id, report_period), as the job assigns them.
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
      AND c.customer_name IS NOT NULL AND c.customer_address IS NOT NULL
      AND c.customer_birthday IS NOT NULL AND c.customer_email IS NOT NULL
),
monthly AS (
    SELECT customer_id, report_period,
           sum(product_price) AS month_spend,
           CAST(round(sum(product_price) * 100) AS BIGINT) AS cents,
           count(*) AS n,
           quantile_cont(lead_time_days, 0.5) AS median_raw,
           count(*) FILTER (WHERE order_status = 'created') AS c_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS c_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS c_done,
           count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
    FROM detail GROUP BY customer_id, report_period
),
categories AS (
    SELECT customer_id, report_period, product_type,
           row_number() OVER (PARTITION BY customer_id, report_period
                              ORDER BY count(*) DESC, product_type ASC NULLS LAST) AS rn
    FROM detail GROUP BY customer_id, report_period, product_type
),
craftsmen AS (
    SELECT customer_id, craftsman_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, craftsman_id ASC) AS rn
    FROM detail GROUP BY customer_id, craftsman_id
),
ltv AS (
    SELECT customer_id, sum(product_price) AS ltv FROM detail GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY m.customer_id, m.report_period) AS BIGINT) AS id,
       m.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
       CAST(l.ltv AS DECIMAL(15,2)) AS customer_ltv,
       CAST(((m.cents + 5) // 10) * 0.01 AS DECIMAL(15,2)) AS platform_income_month,
       CAST(m.n AS BIGINT) AS count_month_orders,
       CAST(((2 * m.cents + m.n) // (2 * m.n)) * 0.01 AS DECIMAL(10,2)) AS avg_month_price_order,
       CAST(round_even(m.median_raw, 0) AS SMALLINT) AS median_month_order_lead_time_days,
       t.product_type AS top_month_product_category,
       k.craftsman_id AS top_craftsman_id,
       CAST(m.c_created AS BIGINT) AS count_month_order_created,
       CAST(m.c_in_progress AS BIGINT) AS count_month_order_in_progress,
       CAST(m.c_delivery AS BIGINT) AS count_month_order_delivery,
       CAST(m.c_done AS BIGINT) AS count_month_order_done,
       CAST(m.c_not_done AS BIGINT) AS count_month_order_not_done,
       m.report_period
FROM monthly m
JOIN d_customer c ON c.customer_id = m.customer_id
JOIN ltv l ON l.customer_id = m.customer_id
JOIN categories t ON t.customer_id = m.customer_id AND t.report_period = m.report_period AND t.rn = 1
JOIN craftsmen k ON k.customer_id = m.customer_id AND k.rn = 1

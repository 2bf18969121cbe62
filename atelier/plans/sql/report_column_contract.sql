-- Candidate report rows breaking a column rule, one row per rule.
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
),
monthly AS (
    SELECT customer_id, report_period,
           sum(product_price) AS month_spend,
           CAST(round(sum(product_price) * 100) AS BIGINT) AS cents,
           count(*) AS n,
           quantile_cont(lead_time_days, 0.5) AS median_raw,
           count(lead_time_days) AS lead_time_orders,
           count(*) FILTER (WHERE order_status = 'created') AS c_created,
           count(*) FILTER (WHERE order_status = 'in progress') AS c_in_progress,
           count(*) FILTER (WHERE order_status = 'delivery') AS c_delivery,
           count(*) FILTER (WHERE order_status = 'done') AS c_done,
           count(*) FILTER (WHERE order_status <> 'done') AS c_not_done
    FROM detail GROUP BY customer_id, report_period
),
ltv AS (SELECT customer_id, sum(product_price) AS ltv FROM detail GROUP BY customer_id),
rules AS (
    SELECT m.customer_id, m.report_period, unnest([
        CASE WHEN c.customer_name IS NULL THEN 'null customer_name' END,
        CASE WHEN c.customer_address IS NULL THEN 'null customer_address' END,
        CASE WHEN c.customer_birthday IS NULL THEN 'null customer_birthday' END,
        CASE WHEN c.customer_email IS NULL THEN 'null customer_email' END,
        CASE WHEN round_even(m.median_raw, 0) > 32767 THEN 'median overflow' END,
        CASE WHEN ((2 * m.cents + m.n) // (2 * m.n)) >= 10000000000 THEN 'average overflow' END,
        CASE WHEN (m.cents + 5) // 10 >= 1000000000000000 OR abs(l.ltv) >= 10000000000000 THEN 'income overflow' END
    ]) AS rule
    FROM monthly m JOIN d_customer c ON c.customer_id = m.customer_id JOIN ltv l ON l.customer_id = m.customer_id
)
SELECT customer_id, report_period, rule FROM rules WHERE rule IS NOT NULL

-- Orders stamped after 2026-11-15 but created before November 2026.
SELECT CAST(date_trunc('month', order_created_date) AS DATE) AS report_period,
       CAST(count(*) AS BIGINT) AS late_orders, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM f_order
WHERE load_dttm > TIMESTAMPTZ '2026-11-15 00:00:00+00' AND order_created_date < DATE '2026-11-01'
GROUP BY 1

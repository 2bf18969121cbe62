-- Cohorts of customers by first month, with a row for every later month up to the latest one.
WITH detail AS (
    SELECT f.customer_id, p.product_price, CAST(date_trunc('month', f.order_created_date) AS DATE) AS month
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    WHERE f.order_created_date IS NOT NULL
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
      AND f.customer_id IN (SELECT customer_id FROM d_customer)
),
members AS (SELECT customer_id, min(month) AS cohort_month FROM detail GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_customers FROM members GROUP BY cohort_month),
grid AS (
    SELECT c.*, unnest(range(0, CAST(datediff('month', c.cohort_month, (SELECT max(month) FROM detail)) AS BIGINT) + 1))
           AS months_since
    FROM cohorts c
),
orders AS (
    SELECT m.cohort_month, datediff('month', m.cohort_month, d.month) AS months_since, d.customer_id,
           CAST(coalesce(d.product_price, 0) * 100 AS BIGINT) AS cents
    FROM detail d JOIN members m ON m.customer_id = d.customer_id
)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_customers,
       (SELECT count(DISTINCT o.customer_id) FROM orders o
        WHERE o.cohort_month = g.cohort_month AND o.months_since = g.months_since) AS active_customers,
       CAST((SELECT coalesce(sum(o.cents), 0) FROM orders o
             WHERE o.cohort_month = g.cohort_month AND o.months_since = g.months_since) * 0.01 AS DECIMAL(25,2))
           AS spend_month,
       CAST(((2 * (SELECT sum(o.cents) FROM orders o
                   WHERE o.cohort_month = g.cohort_month AND o.months_since <= g.months_since) + g.cohort_customers)
             // (2 * g.cohort_customers)) * 0.01 AS DECIMAL(25,2)) AS avg_spend_to_date
FROM grid g

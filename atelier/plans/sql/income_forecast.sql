-- Income per category on a full grid of months, and its mean with each month weighing 0.8 times the next.
WITH monthly AS (
    SELECT p.product_type, CAST(date_trunc('month', f.order_created_date) AS DATE) AS month,
           round(coalesce(sum(p.product_price), 0) * 0.10, 2) AS income
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    WHERE f.order_created_date IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT g.product_type, g.month, coalesce(m.income, 0) AS income
    FROM (SELECT product_type, CAST(unnest(generate_series(min(month), DATE '2027-03-01', INTERVAL 1 MONTH)) AS DATE) AS month
          FROM monthly GROUP BY product_type) g
    LEFT JOIN monthly m ON m.product_type IS NOT DISTINCT FROM g.product_type AND m.month = g.month
),
cutoffs AS (
    SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff
),
forecasts AS (
    SELECT cutoff, product_type,
           sum(CAST(income AS DOUBLE) * pow(0.8, date_diff('month', month, cutoff)))
               / sum(pow(0.8, date_diff('month', month, cutoff))) AS expected
    FROM cutoffs JOIN grid ON month < cutoff
    GROUP BY ALL
)
SELECT f.cutoff, g.month AS target_month, f.product_type, round(f.expected, 2) AS forecast_income,
       CASE WHEN g.month < DATE '2026-12-01' THEN g.income END AS actual_income
FROM forecasts f
JOIN grid g ON g.product_type IS NOT DISTINCT FROM f.product_type
    AND g.month >= f.cutoff AND g.month < f.cutoff + INTERVAL 3 MONTH

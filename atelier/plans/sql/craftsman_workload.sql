-- Orders on hand per craftsman and month, counted day by day up to 2026-12-01.
WITH held AS (
    SELECT f.craftsman_id, f.order_created_date AS first_day,
           CASE WHEN f.order_completion_date <= DATE '2026-12-01' THEN f.order_completion_date - 1
                WHEN replace(regexp_replace(lower(f.order_status), '^\s+|\s+$', '', 'g'), '_', ' ')
                     IN ('created', 'in progress', 'delivery') THEN DATE '2026-12-01' END AS last_day
    FROM f_order f
    JOIN d_product p ON p.product_id = f.product_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    WHERE f.order_created_date <= DATE '2026-12-01'
),
daily AS (
    SELECT craftsman_id, day, count(*) AS on_hand
    FROM (SELECT craftsman_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
          FROM held WHERE last_day >= first_day)
    GROUP BY craftsman_id, day
),
monthly AS (
    SELECT craftsman_id, CAST(date_trunc('month', day) AS DATE) AS month, max(on_hand) AS peak_orders,
           arg_max(day, (on_hand, DATE '2100-01-01' - day)) AS peak_day, sum(on_hand) AS order_days
    FROM daily GROUP BY ALL
)
SELECT craftsman_id, month, peak_orders, peak_day,
       CAST(floor(200 * order_days / (least(last_day(month), DATE '2026-12-01') - month + 1) + 1) AS BIGINT) // 2 / 100
           AS avg_orders
FROM monthly

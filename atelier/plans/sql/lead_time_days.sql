-- Whole days to completion, only when completed strictly after creation.
SELECT order_id,
       CASE WHEN order_completion_date > order_created_date
            THEN CAST(order_completion_date - order_created_date AS INTEGER) END AS lead_time_days
FROM f_order

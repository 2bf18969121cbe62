-- Newest stamp of the delta after 2026-11-15, or the watermark itself.
WITH star AS (
    SELECT f.order_id, f.order_created_date, f.order_completion_date, f.order_status,
           f.load_dttm AS order_load_dttm,
           k.craftsman_id, k.craftsman_name, k.craftsman_address, k.craftsman_birthday, k.craftsman_email,
           k.load_dttm AS craftsman_load_dttm,
           c.customer_id, c.customer_name, c.customer_address, c.customer_birthday, c.customer_email,
           c.load_dttm AS customer_load_dttm,
           p.product_id, p.product_name, p.product_description, p.product_type, p.product_price,
           p.load_dttm AS product_load_dttm
    FROM f_order f
    JOIN d_craftsman k ON k.craftsman_id = f.craftsman_id
    JOIN d_customer c ON c.customer_id = f.customer_id
    JOIN d_product p ON p.product_id = f.product_id
),
delta AS (
    SELECT * FROM star
    WHERE order_load_dttm > TIMESTAMPTZ '2026-11-15 00:00:00+00' OR craftsman_load_dttm > TIMESTAMPTZ '2026-11-15 00:00:00+00'
       OR customer_load_dttm > TIMESTAMPTZ '2026-11-15 00:00:00+00' OR product_load_dttm > TIMESTAMPTZ '2026-11-15 00:00:00+00'
)
SELECT timezone('UTC', greatest(coalesce(max(greatest(order_load_dttm, craftsman_load_dttm, customer_load_dttm,
                                                    product_load_dttm)), TIMESTAMPTZ '2026-11-15 00:00:00+00'), TIMESTAMPTZ '2026-11-15 00:00:00+00')) AS next_watermark
FROM delta

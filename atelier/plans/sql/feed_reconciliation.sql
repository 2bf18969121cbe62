-- Outcome of every order row of the four feeds: each row is numbered and joined to its partners.
WITH made AS (
    SELECT 'source1' AS feed, w.rowid_ AS r, w.* EXCLUDE (rowid_), TRUE AS found
    FROM (SELECT row_number() OVER () AS rowid_, * FROM craft_market_wide) w
    UNION ALL BY NAME
    SELECT 'source2' AS feed, o.rowid_ AS r, o.order_created_date, o.order_completion_date, o.order_status,
           m.craftsman_name, m.craftsman_email, m.product_name, m.product_description, m.product_price,
           o.customer_name, o.customer_email, m.product_id IS NOT NULL AS found
    FROM (SELECT row_number() OVER () AS rowid_, * FROM craft_market_orders_customers) o
    LEFT JOIN craft_market_masters_products m ON o.product_id = m.product_id AND o.craftsman_id = m.craftsman_id
    UNION ALL BY NAME
    SELECT 'source3' AS feed, o.rowid_ AS r, o.order_created_date, o.order_completion_date, o.order_status,
           k.craftsman_name, k.craftsman_email, o.product_name, o.product_description, o.product_price,
           c.customer_name, c.customer_email, k.craftsman_id IS NOT NULL AND c.customer_id IS NOT NULL AS found
    FROM (SELECT row_number() OVER () AS rowid_, * FROM craft_market_orders) o
    LEFT JOIN craft_market_craftsmans k ON o.craftsman_id = k.craftsman_id
    LEFT JOIN craft_market_customers c ON o.customer_id = c.customer_id
    UNION ALL BY NAME
    SELECT 'source4' AS feed, o.rowid_ AS r, o.order_created_date, o.order_completion_date, o.order_status,
           o.craftsman_name, o.craftsman_email, o.product_name, o.product_description, o.product_price,
           c.customer_name, c.customer_email, c.customer_id IS NOT NULL AS found
    FROM (SELECT row_number() OVER () AS rowid_, * FROM craft_products_orders) o
    LEFT JOIN external_customers c ON o.customer_id = c.customer_id
),
keyed AS (
    SELECT feed, r, found, order_completion_date, order_status,
           CASE WHEN found AND craftsman_name IS NOT NULL AND craftsman_email IS NOT NULL AND customer_name IS NOT NULL
                     AND customer_email IS NOT NULL AND product_name IS NOT NULL AND product_description IS NOT NULL
                     AND product_price IS NOT NULL AND order_created_date IS NOT NULL
                THEN row(craftsman_name, craftsman_email, customer_name, customer_email, product_name,
                         product_description, product_price, order_created_date) END AS match_key
    FROM made
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY match_key
                           ORDER BY order_completion_date DESC NULLS LAST, order_status DESC NULLS LAST) AS place
    FROM keyed
),
outcomes AS (
    SELECT feed, r,
           CASE WHEN NOT bool_or(found) THEN 'orphan'
                WHEN count(match_key) = 0 THEN 'rejected'
                WHEN bool_or(match_key IS NOT NULL AND place = 1) THEN 'loaded'
                ELSE 'superseded' END AS outcome
    FROM ranked GROUP BY feed, r
)
SELECT o.feed, o.outcome, count(DISTINCT o.r) AS order_rows, count(DISTINCT k.match_key) AS match_keys
FROM outcomes o JOIN keyed k ON k.feed = o.feed AND k.r = o.r
GROUP BY o.feed, o.outcome

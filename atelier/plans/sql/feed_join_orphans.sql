-- Feed order rows without their partner row.
SELECT 'source2' AS feed, o.order_id, 'listing' AS missing
FROM craft_market_orders_customers o
WHERE NOT EXISTS (SELECT 1 FROM craft_market_masters_products m
                  WHERE m.product_id = o.product_id AND m.craftsman_id = o.craftsman_id)
UNION ALL
SELECT 'source3', o.order_id,
       CASE WHEN k.craftsman_id IS NULL AND c.customer_id IS NULL THEN 'both'
            WHEN k.craftsman_id IS NULL THEN 'craftsman' ELSE 'customer' END
FROM craft_market_orders o
LEFT JOIN (SELECT DISTINCT craftsman_id FROM craft_market_craftsmans) k ON k.craftsman_id = o.craftsman_id
LEFT JOIN (SELECT DISTINCT customer_id FROM craft_market_customers) c ON c.customer_id = o.customer_id
WHERE k.craftsman_id IS NULL OR c.customer_id IS NULL
UNION ALL
SELECT 'source4', p.order_id, 'customer'
FROM craft_products_orders p
WHERE NOT EXISTS (SELECT 1 FROM external_customers c WHERE c.customer_id = p.customer_id)

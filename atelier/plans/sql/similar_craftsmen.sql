-- For each craftsman the ten others with the greatest share of common customers, all pairs compared.
WITH bought AS (
    SELECT DISTINCT f.craftsman_id, f.customer_id
    FROM f_order f
    WHERE f.order_created_date IS NOT NULL
      AND f.craftsman_id IN (SELECT craftsman_id FROM d_craftsman)
      AND f.customer_id IN (SELECT customer_id FROM d_customer)
      AND f.product_id IN (SELECT product_id FROM d_product)
),
sizes AS (SELECT craftsman_id, count(*) AS customers FROM bought GROUP BY craftsman_id),
pairs AS (
    SELECT a.craftsman_id, b.craftsman_id AS similar_craftsman_id, count(*) AS shared_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.craftsman_id <> b.craftsman_id
    GROUP BY a.craftsman_id, b.craftsman_id
),
scored AS (
    SELECT p.*, p.shared_customers / (s.customers + t.customers - p.shared_customers) AS similarity
    FROM pairs p
    JOIN sizes s ON s.craftsman_id = p.craftsman_id
    JOIN sizes t ON t.craftsman_id = p.similar_craftsman_id
),
ranked AS (
    SELECT craftsman_id,
           CAST(row_number() OVER (PARTITION BY craftsman_id
                                   ORDER BY similarity DESC, similar_craftsman_id) AS INTEGER) AS position,
           similar_craftsman_id, shared_customers, similarity
    FROM scored
)
SELECT * FROM ranked WHERE position <= 10

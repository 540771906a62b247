-- Per item name: buyers, buyers who buy it again within 30 days after their first
-- purchase of it, and that share in percent (rounded half away from zero on integers).
WITH b AS (SELECT p.customer_id, m.product_name, p.order_date FROM purchases p JOIN menu m USING (product_id)),
f AS (SELECT customer_id, product_name, min(order_date) AS first_day FROM b GROUP BY 1, 2),
a AS (
    SELECT f.customer_id, f.product_name,
           EXISTS (SELECT 1 FROM b WHERE b.customer_id = f.customer_id AND b.product_name = f.product_name
                   AND b.order_date > f.first_day AND b.order_date <= f.first_day + 30) AS again
    FROM f
)
SELECT product_name, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE again) AS BIGINT) AS reorderers,
       CAST((20000 * count(*) FILTER (WHERE again) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS reorder_pct
FROM a GROUP BY product_name

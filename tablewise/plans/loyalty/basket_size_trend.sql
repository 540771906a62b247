-- Baskets (customer and day), purchases and mean distinct items per basket per month and
-- membership flag; the mean is rounded half up to four places with integer arithmetic.
WITH b AS (
    SELECT p.customer_id, p.order_date,
           CASE WHEN s.join_date IS NOT NULL AND p.order_date >= s.join_date THEN 'Y' ELSE 'N' END AS member,
           count(DISTINCT m.product_name) AS items, count(*) AS rows_
    FROM purchases p JOIN menu m USING (product_id) LEFT JOIN members s USING (customer_id)
    GROUP BY 1, 2, 3
)
SELECT date_trunc('month', order_date)::DATE AS month, member, CAST(count(*) AS BIGINT) AS baskets,
       CAST(sum(rows_) AS BIGINT) AS purchases,
       CAST((20000 * CAST(sum(items) AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS mean_items
FROM b GROUP BY 1, 2

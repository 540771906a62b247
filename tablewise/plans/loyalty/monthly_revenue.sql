-- Revenue, purchases and distinct customers per month and membership flag.
WITH j AS (
    SELECT date_trunc('month', p.order_date)::DATE AS month,
           CASE WHEN s.join_date IS NOT NULL AND p.order_date >= s.join_date THEN 'Y' ELSE 'N' END AS member,
           p.customer_id, m.price
    FROM purchases p JOIN menu m USING (product_id) LEFT JOIN members s USING (customer_id)
)
SELECT month, member, CAST(sum(price) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM j GROUP BY 1, 2

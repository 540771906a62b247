-- Revenue and purchases per order date over purchases of known items.
SELECT p.order_date, CAST(sum(m.price) AS DECIMAL(22,2)) AS revenue, CAST(count(*) AS BIGINT) AS purchases
FROM purchases p JOIN menu m USING (product_id)
GROUP BY p.order_date

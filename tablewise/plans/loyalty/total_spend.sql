-- Total price of each customer's purchases of known items.
SELECT p.customer_id, CAST(sum(m.price) AS DECIMAL(22,2)) AS total_spent
FROM purchases p JOIN menu m USING (product_id)
GROUP BY p.customer_id

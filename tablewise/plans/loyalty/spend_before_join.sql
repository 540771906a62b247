-- Distinct item names and total price each member bought before joining.
SELECT p.customer_id, CAST(count(DISTINCT m.product_name) AS BIGINT) AS total_items,
       CAST(sum(m.price) AS DECIMAL(22,2)) AS total_amount
FROM purchases p JOIN menu m USING (product_id) JOIN members s USING (customer_id)
WHERE p.order_date < s.join_date
GROUP BY p.customer_id

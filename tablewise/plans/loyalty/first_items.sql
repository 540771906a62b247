-- Distinct item names bought on each customer's first day with a known item.
WITH j AS (SELECT p.customer_id, p.order_date, m.product_name FROM purchases p JOIN menu m USING (product_id)),
f AS (SELECT customer_id, min(order_date) AS d FROM j GROUP BY customer_id)
SELECT DISTINCT j.customer_id, j.product_name
FROM j JOIN f ON f.customer_id = j.customer_id AND f.d = j.order_date

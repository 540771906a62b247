-- Items of each member's first purchase day on or after the join date, not de-duplicated.
WITH j AS (SELECT p.customer_id, p.order_date, m.product_name
           FROM purchases p JOIN menu m USING (product_id) JOIN members s USING (customer_id)
           WHERE s.join_date IS NOT NULL AND p.order_date >= s.join_date),
f AS (SELECT customer_id, min(order_date) AS d FROM j GROUP BY customer_id)
SELECT j.customer_id, j.product_name FROM j JOIN f ON f.customer_id = j.customer_id AND f.d = j.order_date

-- Every purchase of a known item with 'Y' when made on or after the join date.
SELECT p.customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN s.join_date IS NOT NULL AND p.order_date >= s.join_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p JOIN menu m USING (product_id) LEFT JOIN members s USING (customer_id)

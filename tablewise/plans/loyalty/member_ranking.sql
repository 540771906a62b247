-- Every purchase with the dense rank of the customer's member purchase days, null otherwise.
WITH j AS (
    SELECT p.customer_id, p.order_date, s.join_date, m.product_name, m.price,
           coalesce(p.order_date >= s.join_date, false) AS is_member
    FROM purchases p JOIN menu m USING (product_id) LEFT JOIN members s USING (customer_id)
)
SELECT customer_id, order_date, join_date, product_name, price,
       CASE WHEN is_member THEN CAST(dense_rank() OVER (PARTITION BY customer_id, is_member ORDER BY order_date) AS INTEGER) END AS ranking
FROM j

-- The member ranking re-joined on customer and dates: k member purchases on one day give k * k rows.
WITH j AS (
    SELECT p.customer_id, p.order_date, s.join_date, m.product_name, m.price,
           coalesce(p.order_date >= s.join_date, false) AS is_member
    FROM purchases p JOIN menu m USING (product_id) LEFT JOIN members s USING (customer_id)
), r AS (
    SELECT customer_id, order_date, join_date, product_name, price,
           CAST(dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER) AS ranking
    FROM j WHERE is_member
)
SELECT j.customer_id, j.order_date, j.join_date, j.product_name, j.price, r.ranking
FROM j LEFT JOIN r ON j.is_member AND r.customer_id = j.customer_id AND r.order_date = j.order_date

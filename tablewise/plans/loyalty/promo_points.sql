-- Member points from the join date through 2021-01-31; everything doubles in the first
-- eight days (join date through join date + 7), afterwards only 'sushi'.
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN p.order_date <= s.join_date + 7 OR m.product_name = 'sushi'
                               THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_points
FROM purchases p JOIN menu m USING (product_id) JOIN members s USING (customer_id)
WHERE p.order_date >= s.join_date AND p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id

-- Spend, points and running balance per member and purchase day since joining.
WITH d AS (
    SELECT p.customer_id, p.order_date, sum(m.price) AS spent,
           sum(m.price * CASE WHEN p.order_date <= s.join_date + 7 OR m.product_name = 'sushi'
                              THEN 20 ELSE 10 END) AS points
    FROM purchases p JOIN menu m USING (product_id) JOIN members s USING (customer_id)
    WHERE p.order_date >= s.join_date
    GROUP BY 1, 2
)
SELECT customer_id, order_date, CAST(spent AS DECIMAL(22,2)) AS spent, CAST(points AS DECIMAL(38,2)) AS points,
       CAST(sum(points) OVER (PARTITION BY customer_id ORDER BY order_date) AS DECIMAL(38,2)) AS balance
FROM d

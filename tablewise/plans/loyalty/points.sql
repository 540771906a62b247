-- Ten points per unit of price, twenty for 'sushi', per customer.
SELECT p.customer_id,
       CAST(sum(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_points
FROM purchases p JOIN menu m USING (product_id)
GROUP BY p.customer_id

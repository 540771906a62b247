-- Each member's spend and visit days before and after joining.
SELECT p.customer_id,
       CAST(coalesce(sum(m.price) FILTER (WHERE p.order_date < s.join_date), 0) AS DECIMAL(22,2)) AS spend_before,
       CAST(coalesce(sum(m.price) FILTER (WHERE p.order_date >= s.join_date), 0) AS DECIMAL(22,2)) AS spend_after,
       CAST(count(DISTINCT p.order_date) FILTER (WHERE p.order_date < s.join_date) AS BIGINT) AS days_before,
       CAST(count(DISTINCT p.order_date) FILTER (WHERE p.order_date >= s.join_date) AS BIGINT) AS days_after
FROM purchases p JOIN menu m USING (product_id) JOIN members s USING (customer_id)
WHERE s.join_date IS NOT NULL
GROUP BY p.customer_id

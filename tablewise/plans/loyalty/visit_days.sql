-- Distinct purchase days per customer.
SELECT customer_id, CAST(count(DISTINCT order_date) AS BIGINT) AS no_of_times_visited
FROM purchases GROUP BY customer_id

-- Visit days, mean and largest gap between consecutive visit days per customer.
WITH d AS (SELECT DISTINCT customer_id, order_date FROM purchases),
g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d)
SELECT customer_id, CAST(count(*) AS BIGINT) AS visit_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2

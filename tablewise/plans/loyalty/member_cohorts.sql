-- Active members, purchases and spend per join-month cohort and months since joining.
SELECT date_trunc('month', s.join_date)::DATE AS cohort,
       CAST((year(p.order_date) * 12 + month(p.order_date)) - (year(s.join_date) * 12 + month(s.join_date)) AS INTEGER) AS months_after,
       CAST(count(DISTINCT p.customer_id) AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS purchases,
       CAST(sum(m.price) AS DECIMAL(22,2)) AS spend
FROM purchases p JOIN menu m USING (product_id) JOIN members s USING (customer_id)
WHERE s.join_date IS NOT NULL AND p.order_date >= s.join_date
GROUP BY 1, 2

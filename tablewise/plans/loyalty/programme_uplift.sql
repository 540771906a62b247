-- Mean spend in the 90 days before and from joining, of members and of customers who never joined.
WITH b AS (
  SELECT p.customer_id, p.order_date, m.price FROM purchases p JOIN menu m USING (product_id)
), chosen AS (
  SELECT customer_id, join_date FROM members
  WHERE customer_id IN (SELECT customer_id FROM b)
    AND join_date - 90 >= (SELECT min(order_date) FROM b) AND join_date + 89 <= (SELECT max(order_date) FROM b)
), own AS (
  SELECT c.customer_id, c.join_date,
         coalesce(sum(price) FILTER (order_date BETWEEN join_date - 90 AND join_date - 1), 0) AS before,
         coalesce(sum(price) FILTER (order_date BETWEEN join_date AND join_date + 89), 0) AS after
  FROM chosen c JOIN b USING (customer_id) GROUP BY 1, 2
), others AS (
  SELECT * FROM b WHERE customer_id NOT IN (SELECT customer_id FROM members)
), daily AS (SELECT order_date, sum(price) AS spend FROM others GROUP BY 1),
same_days AS (
  SELECT join_date, (SELECT count(DISTINCT customer_id) FROM others) AS n,
         coalesce(sum(spend) FILTER (order_date BETWEEN join_date - 90 AND join_date - 1), 0) AS before,
         coalesce(sum(spend) FILTER (order_date BETWEEN join_date AND join_date + 89), 0) AS after
  FROM (SELECT DISTINCT join_date FROM chosen)
  LEFT JOIN daily ON order_date BETWEEN join_date - 90 AND join_date + 89 GROUP BY 1
), months AS (
  SELECT CAST(date_trunc('month', join_date) AS DATE) AS month, count(*) AS members,
         avg(CAST(own.before AS DOUBLE)) AS member_before, avg(CAST(own.after AS DOUBLE)) AS member_after,
         avg(CAST(s.before AS DOUBLE) / nullif(n, 0)) AS other_before,
         avg(CAST(s.after AS DOUBLE) / nullif(n, 0)) AS other_after
  FROM own JOIN same_days s USING (join_date) GROUP BY 1
)
SELECT *, (member_after / nullif(member_before, 0)) / nullif(other_after / nullif(other_before, 0), 0) AS uplift
FROM months

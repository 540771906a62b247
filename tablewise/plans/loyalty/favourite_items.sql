-- Each customer's most bought item names, with ties.
WITH c AS (SELECT p.customer_id, m.product_name, CAST(count(*) AS BIGINT) AS no_of_times_bought
           FROM purchases p JOIN menu m USING (product_id) GROUP BY 1, 2),
b AS (SELECT *, max(no_of_times_bought) OVER (PARTITION BY customer_id) AS best FROM c)
SELECT customer_id, product_name, no_of_times_bought FROM b WHERE no_of_times_bought = best

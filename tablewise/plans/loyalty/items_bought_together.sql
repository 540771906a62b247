-- Pairs of different item names found in one customer's purchases of one day.
WITH b AS (SELECT DISTINCT p.customer_id, p.order_date, m.product_name
           FROM purchases p JOIN menu m USING (product_id))
SELECT a.product_name AS item_a, c.product_name AS item_b, CAST(count(*) AS BIGINT) AS baskets
FROM b a JOIN b c ON a.customer_id = c.customer_id AND a.order_date = c.order_date
                 AND a.product_name < c.product_name
GROUP BY 1, 2

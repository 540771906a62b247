-- The most purchased item name, ties to the first name.
SELECT m.product_name AS most_purchased_item, CAST(count(*) AS BIGINT) AS no_of_times_purchased
FROM purchases p JOIN menu m USING (product_id)
GROUP BY m.product_name
ORDER BY no_of_times_purchased DESC, most_purchased_item
LIMIT 1

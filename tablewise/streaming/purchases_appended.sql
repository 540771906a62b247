-- Every purchase row exactly as often as it was delivered.
SELECT customer_id, order_date, product_id, recorded_at FROM purchases

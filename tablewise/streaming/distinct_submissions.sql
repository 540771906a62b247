-- One row per distinct till submission (all four columns).
SELECT DISTINCT customer_id, order_date, product_id, recorded_at FROM purchases

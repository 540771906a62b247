-- Till records of known items, each once, with trimmed card ids.
SELECT DISTINCT trim(customer_id, ' ') AS customer_id, order_date, product_id, recorded_at
FROM purchases WHERE product_id IN (SELECT product_id FROM menu)

-- Costliest and cheapest product-cost rows, ties by product code then name.
WITH r AS (
    SELECT c.product_code, p.product, c.manufacturing_cost
    FROM fact_manufacturing_cost c JOIN dim_product p USING (product_code)
    WHERE c.manufacturing_cost IS NOT NULL
)
(SELECT * FROM r ORDER BY manufacturing_cost DESC, product_code, product LIMIT 1)
UNION
(SELECT * FROM r ORDER BY manufacturing_cost ASC, product_code, product LIMIT 1)

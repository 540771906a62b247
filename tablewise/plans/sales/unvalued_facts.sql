-- Fact rows per fiscal year and reason they cannot be valued or attributed.
WITH flags AS (
    SELECT f.fiscal_year,
           f.product_code NOT IN (SELECT product_code FROM dim_product) AS unknown_product,
           f.customer_code NOT IN (SELECT customer_code FROM dim_customer) AS unknown_customer,
           NOT EXISTS (SELECT 1 FROM fact_gross_price g
                       WHERE g.product_code = f.product_code AND g.fiscal_year = f.fiscal_year) AS no_price,
           f.sold_quantity IS NULL AS null_quantity,
           f.fiscal_year <> year(f.date) + CASE WHEN month(f.date) >= 9 THEN 1 ELSE 0 END AS fiscal_year_mismatch
    FROM fact_sales_monthly f
), reasons AS (
    SELECT fiscal_year, 'unknown_product' AS reason FROM flags WHERE unknown_product
    UNION ALL SELECT fiscal_year, 'unknown_customer' FROM flags WHERE unknown_customer
    UNION ALL SELECT fiscal_year, 'no_price' FROM flags WHERE no_price
    UNION ALL SELECT fiscal_year, 'null_quantity' FROM flags WHERE null_quantity
    UNION ALL SELECT fiscal_year, 'fiscal_year_mismatch' FROM flags WHERE fiscal_year_mismatch
)
SELECT fiscal_year, reason, CAST(count(*) AS BIGINT) AS fact_rows FROM reasons GROUP BY 1, 2

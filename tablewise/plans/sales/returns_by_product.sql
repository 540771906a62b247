-- Returned units, return rows and their gross value per product and stored fiscal year.
WITH r AS (
    SELECT product_code, fiscal_year, CAST(-sum(sold_quantity) AS BIGINT) AS returned_units,
           CAST(count(*) AS BIGINT) AS return_rows
    FROM fact_sales_monthly WHERE sold_quantity < 0 GROUP BY 1, 2
), p AS (
    SELECT product_code, fiscal_year, sum(gross_price) AS price_sum FROM fact_gross_price GROUP BY 1, 2
)
SELECT r.product_code, r.fiscal_year, r.returned_units, r.return_rows,
       CAST(r.returned_units * p.price_sum AS DECIMAL(38,4)) AS returned_gross
FROM r LEFT JOIN p USING (product_code, fiscal_year)

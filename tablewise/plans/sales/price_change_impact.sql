-- Units and gross sales per product and fiscal year at that year's list price and at the
-- previous year's, for products priced in both years.
WITH u AS (SELECT product_code, fiscal_year, CAST(sum(sold_quantity) AS BIGINT) AS units
           FROM fact_sales_monthly GROUP BY 1, 2),
p AS (SELECT product_code, fiscal_year, sum(gross_price) AS price FROM fact_gross_price GROUP BY 1, 2)
SELECT u.product_code, u.fiscal_year, u.units,
       CAST(u.units * now.price AS DECIMAL(38,4)) AS gross_sales,
       CAST(u.units * before.price AS DECIMAL(38,4)) AS gross_at_previous_price,
       CAST(u.units * now.price - u.units * before.price AS DECIMAL(38,4)) AS price_effect
FROM u
JOIN p AS now ON now.product_code = u.product_code AND now.fiscal_year = u.fiscal_year
JOIN p AS before ON before.product_code = u.product_code AND before.fiscal_year = u.fiscal_year - 1

-- Gross sales and distinct customers and products for every combination of place and product levels.
SELECT f.fiscal_year, c.region, c.market, d.division, d.segment, d.category,
       CAST(coalesce(sum(p.gross_price * f.sold_quantity), 0) AS DECIMAL(38,4)) AS gross_sales,
       count(DISTINCT f.customer_code) AS customers, count(DISTINCT f.product_code) AS products
FROM fact_sales_monthly f
JOIN dim_customer c ON c.customer_code = f.customer_code
JOIN dim_product d ON d.product_code = f.product_code
JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
GROUP BY f.fiscal_year, ROLLUP (c.region, c.market), ROLLUP (d.division, d.segment, d.category)

-- Gross sales per calendar month and stored fiscal year of chains LIKE '%Orbix Exclusive%'.
SELECT CAST(month(f.date) AS INTEGER) AS month, f.fiscal_year,
       CAST(sum(g.gross_price * f.sold_quantity) AS DECIMAL(38,4)) AS gross_sales_amount
FROM fact_sales_monthly f
JOIN dim_customer c USING (customer_code)
JOIN fact_gross_price g ON g.product_code = f.product_code AND g.fiscal_year = f.fiscal_year
WHERE c.customer LIKE '%Orbix Exclusive%'
GROUP BY 1, 2

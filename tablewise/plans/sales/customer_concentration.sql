-- Gross sales per fiscal year for the customer code with the most fact rows and for the rest.
WITH top AS (
    SELECT customer_code FROM fact_sales_monthly
    GROUP BY customer_code ORDER BY count(*) DESC, customer_code LIMIT 1
)
SELECT f.fiscal_year,
       CASE WHEN f.customer_code = (SELECT customer_code FROM top) THEN 'largest' ELSE 'others' END AS part,
       CAST(sum(p.gross_price * f.sold_quantity) AS DECIMAL(38,4)) AS gross_sales
FROM fact_sales_monthly f
JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
GROUP BY 1, 2

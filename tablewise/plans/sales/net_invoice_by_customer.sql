-- Gross sales, discount and net invoice sales per customer code and fiscal year.
WITH g AS (
    SELECT f.customer_code, f.fiscal_year,
           CAST(sum(p.gross_price * f.sold_quantity) AS DECIMAL(38,4)) AS gross_sales
    FROM fact_sales_monthly f
    JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
    GROUP BY 1, 2
), d AS (
    SELECT customer_code, fiscal_year, max(pre_invoice_discount_pct) AS discount_pct
    FROM fact_pre_invoice_deductions GROUP BY 1, 2
)
SELECT g.customer_code, g.fiscal_year, g.gross_sales,
       CAST(d.discount_pct AS DECIMAL(5,4)) AS discount_pct,
       CAST(round(g.gross_sales * (1 - d.discount_pct), 4) AS DECIMAL(38,4)) AS net_invoice_sales
FROM g LEFT JOIN d USING (customer_code, fiscal_year)

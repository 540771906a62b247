-- Customer codes in the top five dense ranks of 2021 gross sales within each region.
WITH g AS (
    SELECT c.region, f.customer_code, c.customer,
           CAST(sum(p.gross_price * f.sold_quantity) AS DECIMAL(38,4)) AS gross_sales
    FROM fact_sales_monthly f
    JOIN dim_customer c USING (customer_code)
    JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
    WHERE f.fiscal_year = 2021
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY region ORDER BY gross_sales DESC NULLS LAST) AS INTEGER) AS rank_order
    FROM g
)
SELECT region, customer_code, customer, gross_sales, rank_order FROM r WHERE rank_order <= 5

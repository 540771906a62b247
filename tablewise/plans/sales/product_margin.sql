-- Units (each priced fact row once), gross sales (once per matching price row), unit
-- cost of the same year, cost and margin per product and fiscal year.
WITH priced AS (
    SELECT f.product_code, f.fiscal_year, CAST(sum(p.gross_price * f.sold_quantity) AS DECIMAL(38,4)) AS gross_sales
    FROM fact_sales_monthly f
    JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
    GROUP BY 1, 2
), u AS (
    SELECT f.product_code, f.fiscal_year, CAST(sum(f.sold_quantity) AS BIGINT) AS units
    FROM fact_sales_monthly f
    WHERE EXISTS (SELECT 1 FROM fact_gross_price p
                  WHERE p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year)
    GROUP BY 1, 2
), c AS (
    SELECT product_code, cost_year, max(manufacturing_cost) AS unit_cost
    FROM fact_manufacturing_cost GROUP BY 1, 2
)
SELECT u.product_code, u.fiscal_year, u.units, s.gross_sales,
       CAST(c.unit_cost AS DECIMAL(15,4)) AS unit_cost,
       CAST(u.units * c.unit_cost AS DECIMAL(38,4)) AS cost,
       CAST(s.gross_sales - u.units * c.unit_cost AS DECIMAL(38,4)) AS margin
FROM u JOIN priced s USING (product_code, fiscal_year)
LEFT JOIN c ON c.product_code = u.product_code AND c.cost_year = u.fiscal_year

-- Gross sales, deductions, unit costs and margin of complete facts, and the gross sales of the others.
WITH discounts AS (
  SELECT customer_code, fiscal_year, max(pre_invoice_discount_pct) AS pct
  FROM fact_pre_invoice_deductions GROUP BY 1, 2
), priced AS (
  SELECT product_code, fiscal_year, sum(gross_price) AS price FROM fact_gross_price GROUP BY 1, 2
), valued AS (
  SELECT f.fiscal_year, c.market, coalesce(f.sold_quantity, 0) AS units, d.pct, m.manufacturing_cost AS unit_cost,
         CAST(p.price * coalesce(f.sold_quantity, 0) AS DECIMAL(28,4)) AS gross,
         d.pct IS NOT NULL AND m.manufacturing_cost IS NOT NULL AS complete
  FROM fact_sales_monthly f
  JOIN dim_customer c USING (customer_code)
  JOIN priced p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
  LEFT JOIN discounts d ON d.customer_code = f.customer_code AND d.fiscal_year = f.fiscal_year
  LEFT JOIN (SELECT product_code, cost_year, max(manufacturing_cost) AS manufacturing_cost
             FROM fact_manufacturing_cost GROUP BY 1, 2) m
         ON m.product_code = f.product_code AND m.cost_year = f.fiscal_year
), summed AS (
  SELECT fiscal_year, market,
         CAST(coalesce(sum(gross) FILTER (complete), 0) AS DECIMAL(38,4)) AS gross_sales,
         CAST(round(coalesce(sum(gross * pct) FILTER (complete), 0), 4) AS DECIMAL(38,4)) AS deductions,
         CAST(coalesce(sum(unit_cost * units) FILTER (complete), 0) AS DECIMAL(38,4)) AS manufacturing_cost,
         CAST(coalesce(sum(gross) FILTER (NOT complete), 0) AS DECIMAL(38,4)) AS incomplete_gross_sales
  FROM valued GROUP BY 1, 2
)
SELECT fiscal_year, market, gross_sales, deductions, gross_sales - deductions AS net_invoice_sales,
       manufacturing_cost, gross_sales - deductions - manufacturing_cost AS margin, incomplete_gross_sales
FROM summed

-- Change in gross sales per market and year, by whether the customer code and its product were there before.
WITH sold AS (
  SELECT f.fiscal_year AS y, c.market, f.customer_code AS code, f.product_code AS product,
         coalesce(sum(p.gross_price * f.sold_quantity), 0) AS sales
  FROM fact_sales_monthly f
  JOIN dim_customer c USING (customer_code)
  JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
  GROUP BY ALL
), active AS (SELECT DISTINCT y, code FROM sold),
moved AS (
  SELECT coalesce(n.y, b.y + 1) AS y, coalesce(n.market, b.market) AS market, coalesce(n.code, b.code) AS code,
         n.y IS NOT NULL AS is_now, b.y IS NOT NULL AS was_before,
         coalesce(n.sales, 0) AS now, coalesce(b.sales, 0) AS before
  FROM sold n FULL JOIN sold b ON b.y = n.y - 1 AND b.code = n.code AND b.product = n.product
), marked AS (
  SELECT m.*, a.y IS NOT NULL AS code_now, z.y IS NOT NULL AS code_before
  FROM moved m LEFT JOIN active a ON a.y = m.y AND a.code = m.code
  LEFT JOIN active z ON z.y = m.y - 1 AND z.code = m.code
)
SELECT y AS fiscal_year, market,
       CAST(sum(before) AS DECIMAL(38,4)) AS previous_sales,
       CAST(coalesce(sum(now) FILTER (NOT code_before), 0) AS DECIMAL(38,4)) AS won_customers,
       CAST(coalesce(-sum(before) FILTER (NOT code_now), 0) AS DECIMAL(38,4)) AS lost_customers,
       CAST(coalesce(sum(now) FILTER (code_now AND code_before AND NOT was_before), 0) AS DECIMAL(38,4)) AS added_products,
       CAST(coalesce(-sum(before) FILTER (code_now AND code_before AND NOT is_now), 0) AS DECIMAL(38,4)) AS dropped_products,
       CAST(coalesce(sum(now - before) FILTER (is_now AND was_before), 0) AS DECIMAL(38,4)) AS continued_products,
       CAST(sum(now) AS DECIMAL(38,4)) AS current_sales
FROM marked
WHERE y > (SELECT min(y) FROM sold) AND y <= (SELECT max(y) FROM sold)
GROUP BY ALL

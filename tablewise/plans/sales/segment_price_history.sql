-- Distinct priced products, price rows and price range per segment and fiscal year.
SELECT p.segment, g.fiscal_year, CAST(count(DISTINCT g.product_code) AS BIGINT) AS products,
       CAST(count(*) AS BIGINT) AS price_rows, min(g.gross_price) AS min_price, max(g.gross_price) AS max_price
FROM fact_gross_price g JOIN dim_product p USING (product_code)
GROUP BY 1, 2

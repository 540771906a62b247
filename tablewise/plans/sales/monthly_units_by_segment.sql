-- Units and distinct customer codes per month and segment.
SELECT f.date, p.segment, CAST(sum(f.sold_quantity) AS BIGINT) AS units,
       CAST(count(DISTINCT f.customer_code) AS BIGINT) AS customers
FROM fact_sales_monthly f JOIN dim_product p USING (product_code)
GROUP BY 1, 2

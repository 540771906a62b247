-- Distinct products sold per segment in fiscal 2020 and 2021, segments sold in both.
WITH sold AS (
    SELECT DISTINCT p.segment, f.fiscal_year, f.product_code
    FROM fact_sales_monthly f JOIN dim_product p USING (product_code)
    WHERE f.fiscal_year IN (2020, 2021)
), counts AS (
    SELECT segment,
           count(*) FILTER (WHERE fiscal_year = 2020) AS b,
           count(*) FILTER (WHERE fiscal_year = 2021) AS c
    FROM sold GROUP BY segment
)
SELECT segment, CAST(b AS BIGINT) AS product_count_2020, CAST(c AS BIGINT) AS product_count_2021,
       CAST(c - b AS BIGINT) AS difference
FROM counts
WHERE b > 0 AND c > 0

-- Units sold per fiscal quarter (September-November is Q1) of stored fiscal year 2020.
SELECT CASE WHEN month(date) IN (9, 10, 11) THEN 'Q1'
            WHEN month(date) IN (12, 1, 2) THEN 'Q2'
            WHEN month(date) IN (3, 4, 5) THEN 'Q3'
            ELSE 'Q4' END AS quarter,
       CAST(sum(sold_quantity) AS BIGINT) AS total_sold_quantity
FROM fact_sales_monthly
WHERE fiscal_year = 2020
GROUP BY 1

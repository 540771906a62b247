-- Units and fact rows per stored fiscal year and month.
SELECT fiscal_year, date, CAST(sum(sold_quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS fact_rows
FROM fact_sales_monthly GROUP BY fiscal_year, date

-- One price per product and fiscal year; where re-sent rows disagree the largest is kept.
SELECT product_code, fiscal_year, max(gross_price) AS gross_price
FROM fact_gross_price GROUP BY product_code, fiscal_year

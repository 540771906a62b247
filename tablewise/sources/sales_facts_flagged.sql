-- Every stored fact row with its fiscal-year check and whether both codes are known.
SELECT f.date, f.product_code, f.customer_code, f.sold_quantity, f.fiscal_year,
       f.fiscal_year = year(f.date) + CASE WHEN month(f.date) >= 9 THEN 1 ELSE 0 END AS fiscal_year_ok,
       (f.product_code IN (SELECT product_code FROM dim_product))
         AND (f.customer_code IN (SELECT customer_code FROM dim_customer)) AS known_codes
FROM fact_sales_monthly f

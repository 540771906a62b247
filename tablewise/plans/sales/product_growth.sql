-- Distinct catalogued products sold in fiscal 2020 and 2021 and the percent
-- change, rounded half away from zero with integer arithmetic.
WITH sold AS (
    SELECT DISTINCT f.fiscal_year, f.product_code
    FROM fact_sales_monthly f
    WHERE f.fiscal_year IN (2020, 2021)
      AND f.product_code IN (SELECT product_code FROM dim_product)
), counts AS (
    SELECT CAST(count(*) FILTER (WHERE fiscal_year = 2020) AS BIGINT) AS b,
           CAST(count(*) FILTER (WHERE fiscal_year = 2021) AS BIGINT) AS c
    FROM sold
)
SELECT b AS unique_products_2020,
       c AS unique_products_2021,
       CASE WHEN b = 0 THEN NULL
            ELSE CAST(sign(c - b) * ((20000 * abs(CAST(c - b AS HUGEINT)) + b) // (2 * b)) AS DOUBLE) / 100
       END AS percentage_chg
FROM counts

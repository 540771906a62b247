-- Products with rows in every month present between 2020-09-01 and 2021-08-31.
WITH y AS (
    SELECT product_code, date FROM fact_sales_monthly
    WHERE date >= DATE '2020-09-01' AND date < DATE '2021-09-01'
), m AS (SELECT count(DISTINCT date) AS months FROM y)
SELECT product_code, CAST(count(DISTINCT date) AS BIGINT) AS months_sold
FROM y GROUP BY product_code
HAVING count(DISTINCT date) = (SELECT months FROM m)

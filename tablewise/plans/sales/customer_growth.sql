-- Gross sales per chain name in fiscal 2020 and 2021 and the percent change.
WITH v AS (
    SELECT c.customer, f.fiscal_year, p.gross_price * f.sold_quantity AS value
    FROM fact_sales_monthly f
    JOIN dim_customer c USING (customer_code)
    JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
    WHERE f.fiscal_year IN (2020, 2021)
), s AS (
    SELECT customer,
           CAST(coalesce(sum(value) FILTER (WHERE fiscal_year = 2020), 0) AS DECIMAL(38,4)) AS gross_base,
           CAST(coalesce(sum(value) FILTER (WHERE fiscal_year = 2021), 0) AS DECIMAL(38,4)) AS gross_current
    FROM v GROUP BY customer
), i AS (
    SELECT *, CAST((gross_current - gross_base) * 10000 AS HUGEINT) AS dn, CAST(gross_base * 10000 AS HUGEINT) AS bn
    FROM s
)
SELECT customer, gross_base, gross_current,
       CASE WHEN bn = 0 THEN NULL
            ELSE CAST(sign(dn) * sign(bn) * ((20000 * abs(dn) + abs(bn)) // (2 * abs(bn))) AS DOUBLE) / 100
       END AS pct_change
FROM i

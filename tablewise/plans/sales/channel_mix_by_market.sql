-- 2021 gross sales per market and channel, with each channel's percent of its market.
WITH g AS (
    SELECT c.market, c.channel, CAST(coalesce(sum(p.gross_price * f.sold_quantity), 0) AS DECIMAL(38,4)) AS gross_sales
    FROM fact_sales_monthly f
    JOIN dim_customer c USING (customer_code)
    JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
    WHERE f.fiscal_year = 2021
    GROUP BY 1, 2
), i AS (
    SELECT *, CAST(gross_sales * 10000 AS HUGEINT) AS n,
           CAST(sum(gross_sales) OVER (PARTITION BY market) * 10000 AS HUGEINT) AS t
    FROM g
)
SELECT market, channel, gross_sales,
       CASE WHEN t = 0 THEN NULL
            ELSE CAST(sign(n) * sign(t) * ((20000 * abs(n) + abs(t)) // (2 * abs(t))) AS DOUBLE) / 100
       END AS share_pct
FROM i

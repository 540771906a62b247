-- Gross sales in millions (rounded to 2 places) and percent share of the rounded
-- total per channel, fiscal 2021; rounding half away from zero on integers.
WITH g AS (
    SELECT c.channel, sum(p.gross_price * f.sold_quantity) AS gross
    FROM fact_sales_monthly f
    JOIN dim_customer c USING (customer_code)
    JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
    WHERE f.fiscal_year = 2021
    GROUP BY c.channel
), m AS (
    SELECT channel,
           sign(CAST(gross * 10000 AS HUGEINT))
             * ((2 * abs(CAST(gross * 10000 AS HUGEINT)) + 100000000) // 200000000) AS cents
    FROM g
), t AS (SELECT sum(cents) AS total FROM m)
SELECT channel,
       CAST(cents AS DOUBLE) / 100 AS gross_sales_mln,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST(sign(cents) * sign(total) * ((20000 * abs(cents) + abs(total)) // (2 * abs(total))) AS DOUBLE) / 100
       END AS percentage
FROM m, t

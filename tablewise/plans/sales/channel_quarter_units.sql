-- Units per channel and fiscal quarter of stored fiscal year 2020, zero when none.
WITH f AS (
    SELECT c.channel, f.sold_quantity,
           CASE WHEN month(f.date) IN (9, 10, 11) THEN 1 WHEN month(f.date) IN (12, 1, 2) THEN 2
                WHEN month(f.date) IN (3, 4, 5) THEN 3 ELSE 4 END AS q
    FROM fact_sales_monthly f JOIN dim_customer c USING (customer_code)
    WHERE f.fiscal_year = 2020
)
SELECT channel,
       CAST(coalesce(sum(sold_quantity) FILTER (WHERE q = 1), 0) AS BIGINT) AS q1,
       CAST(coalesce(sum(sold_quantity) FILTER (WHERE q = 2), 0) AS BIGINT) AS q2,
       CAST(coalesce(sum(sold_quantity) FILTER (WHERE q = 3), 0) AS BIGINT) AS q3,
       CAST(coalesce(sum(sold_quantity) FILTER (WHERE q = 4), 0) AS BIGINT) AS q4
FROM f GROUP BY channel

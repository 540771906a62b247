-- Products in the top three dense ranks of 2021 units within each division.
WITH t AS (
    SELECT p.division, f.product_code, p.product, CAST(sum(f.sold_quantity) AS BIGINT) AS total_qty_sold
    FROM fact_sales_monthly f JOIN dim_product p USING (product_code)
    WHERE f.fiscal_year = 2021
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY division ORDER BY total_qty_sold DESC NULLS LAST) AS INTEGER) AS rank_order
    FROM t
)
SELECT division, product_code, product, total_qty_sold, rank_order FROM r WHERE rank_order <= 3

-- Every fact that has a price in its stored fiscal year, once per price row, with its attributes and values.
SELECT f.date, f.fiscal_year, f.product_code, f.customer_code, c.customer, c.channel, c.market, c.region,
       d.division, d.segment, f.sold_quantity, p.gross_price,
       CAST(p.gross_price * f.sold_quantity AS DECIMAL(38,4)) AS gross_sales,
       i.pct AS discount_pct,
       CAST(round(CAST(p.gross_price * f.sold_quantity AS DECIMAL(26,4)) * CAST(1 - i.pct AS DECIMAL(5,4)), 4)
            AS DECIMAL(38,4)) AS net_invoice_sales,
       m.manufacturing_cost AS unit_cost
FROM fact_sales_monthly f
JOIN fact_gross_price p ON p.product_code = f.product_code AND p.fiscal_year = f.fiscal_year
LEFT JOIN dim_customer c ON c.customer_code = f.customer_code
LEFT JOIN dim_product d ON d.product_code = f.product_code
LEFT JOIN (SELECT customer_code, fiscal_year, any_value(pre_invoice_discount_pct) AS pct
           FROM fact_pre_invoice_deductions GROUP BY 1, 2) i
       ON i.customer_code = f.customer_code AND i.fiscal_year = f.fiscal_year
LEFT JOIN fact_manufacturing_cost m ON m.product_code = f.product_code AND m.cost_year = f.fiscal_year

-- Stored row counts of the five sales lookup tables.
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_gross_price', count(*) FROM fact_gross_price
UNION ALL SELECT 'fact_manufacturing_cost', count(*) FROM fact_manufacturing_cost
UNION ALL SELECT 'fact_pre_invoice_deductions', count(*) FROM fact_pre_invoice_deductions

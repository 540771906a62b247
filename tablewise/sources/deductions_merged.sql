-- One discount per customer and fiscal year (repeated deliveries are identical).
SELECT DISTINCT customer_code, fiscal_year, pre_invoice_discount_pct FROM fact_pre_invoice_deductions

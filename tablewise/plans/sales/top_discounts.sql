-- Five largest 2021 discounts in market 'Galiqania' strictly above the mean of all
-- stored discounts (compared exactly as discount * count > sum).
SELECT d.customer_code, c.customer, d.pre_invoice_discount_pct AS average_discount_percentage
FROM fact_pre_invoice_deductions d JOIN dim_customer c USING (customer_code)
WHERE d.fiscal_year = 2021 AND c.market = 'Galiqania'
  AND d.pre_invoice_discount_pct * (SELECT count(pre_invoice_discount_pct) FROM fact_pre_invoice_deductions)
      > (SELECT sum(pre_invoice_discount_pct) FROM fact_pre_invoice_deductions)
ORDER BY d.pre_invoice_discount_pct DESC, d.customer_code, c.customer
LIMIT 5

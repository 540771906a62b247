-- Distinct markets of the chain 'Ixarel Mart' in region 'AsiaPac' (exact text).
SELECT DISTINCT market
FROM dim_customer
WHERE customer = 'Ixarel Mart' AND region = 'AsiaPac'

-- Distinct catalogue products per segment.
SELECT segment, CAST(count(DISTINCT product_code) AS BIGINT) AS product_count
FROM dim_product
GROUP BY segment

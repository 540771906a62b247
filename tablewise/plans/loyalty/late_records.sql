-- Purchase records per delay in days from order date to the UTC date of arrival.
SELECT CAST(CAST(timezone('UTC', recorded_at) AS DATE) - order_date AS INTEGER) AS delay_days,
       CAST(count(*) AS BIGINT) AS records
FROM purchases GROUP BY 1

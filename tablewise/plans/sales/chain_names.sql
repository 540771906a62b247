-- Customer codes with their chain's agreed name: the most used spelling, the last one among equals.
WITH s AS (
    SELECT trim(customer, ' ') AS spelling, upper(trim(customer, ' ')) AS key, count(*) AS codes
    FROM dim_customer GROUP BY 1, 2
), r AS (
    SELECT *, sum(codes) OVER (PARTITION BY key) AS chain_codes,
           row_number() OVER (PARTITION BY key ORDER BY codes DESC, spelling DESC) AS place
    FROM s
)
SELECT c.customer_code, c.customer, r.spelling AS chain, CAST(r.chain_codes AS BIGINT) AS chain_codes
FROM dim_customer c JOIN r ON r.key = upper(trim(c.customer, ' ')) AND r.place = 1

-- Sports held at every games whose season contains 'summer' in any case.
WITH s AS (SELECT sport, games FROM athlete_events WHERE season ILIKE '%summer%')
SELECT sport, CAST(count(DISTINCT games) AS BIGINT) AS no_of_times
FROM s GROUP BY sport
HAVING count(DISTINCT games) = (SELECT count(DISTINCT games) FROM s)

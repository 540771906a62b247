-- Names in the top five dense ranks of gold entries.
WITH g AS (SELECT name, CAST(count(*) AS BIGINT) AS no_of_gold_medals FROM athlete_events
           WHERE medal = 'Gold' GROUP BY name),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY no_of_gold_medals DESC) AS INTEGER) AS d_rnk FROM g)
SELECT * FROM r WHERE d_rnk <= 5

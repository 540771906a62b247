-- Regions in the top five dense ranks of medal entries with a lookup row.
WITH g AS (SELECT r.region, CAST(count(*) AS BIGINT) AS total_medals_won
           FROM athlete_events e JOIN noc_regions r USING (noc)
           WHERE e.medal IN ('Gold', 'Silver', 'Bronze') GROUP BY r.region),
k AS (SELECT *, CAST(dense_rank() OVER (ORDER BY total_medals_won DESC) AS INTEGER) AS d_rnk FROM g)
SELECT * FROM k WHERE d_rnk <= 5

-- Regions (null region its own group) present at every games among entries with a lookup row.
WITH j AS (SELECT e.games, r.region FROM athlete_events e JOIN noc_regions r USING (noc))
SELECT region, CAST(count(DISTINCT games) AS BIGINT) AS no_of_times_country_participated
FROM j GROUP BY region
HAVING count(DISTINCT games) = (SELECT count(DISTINCT games) FROM j)

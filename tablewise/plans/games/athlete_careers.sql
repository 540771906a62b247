-- Career summary per athlete id; name is the largest of the id's names.
SELECT id, max(name) AS name, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT games) AS BIGINT) AS games_count, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS medals
FROM athlete_events GROUP BY id

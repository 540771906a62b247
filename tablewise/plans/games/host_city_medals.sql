-- Games held, entries and medal entries per host city and season.
SELECT city, season, CAST(count(DISTINCT games) AS BIGINT) AS games_held, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS medal_entries
FROM athlete_events GROUP BY city, season

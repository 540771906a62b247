-- Athlete ids entered in more than one sport, with entries and medal entries.
SELECT id, max(name) AS name, CAST(count(DISTINCT sport) AS BIGINT) AS sports,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS BIGINT) AS medals
FROM athlete_events GROUP BY id HAVING count(DISTINCT sport) > 1

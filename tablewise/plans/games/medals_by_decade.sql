-- Entries and medal entries per season and decade.
SELECT season, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE medal = 'Gold') AS BIGINT) AS gold,
       CAST(count(*) FILTER (WHERE medal = 'Silver') AS BIGINT) AS silver,
       CAST(count(*) FILTER (WHERE medal = 'Bronze') AS BIGINT) AS bronze
FROM athlete_events GROUP BY 1, 2

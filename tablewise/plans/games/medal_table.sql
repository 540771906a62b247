-- Gold, silver and bronze entries per region with a medal.
SELECT r.region,
       CAST(count(*) FILTER (WHERE e.medal = 'Gold') AS BIGINT) AS gold,
       CAST(count(*) FILTER (WHERE e.medal = 'Silver') AS BIGINT) AS silver,
       CAST(count(*) FILTER (WHERE e.medal = 'Bronze') AS BIGINT) AS bronze
FROM athlete_events e JOIN noc_regions r USING (noc)
WHERE e.medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY r.region

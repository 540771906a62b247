-- Medal entries of region 'Solelaania' in 'Hockey' per games.
SELECT e.games, CAST(count(*) AS BIGINT) AS medals_won
FROM athlete_events e JOIN noc_regions r USING (noc)
WHERE r.region = 'Solelaania' AND e.sport = 'Hockey' AND e.medal <> 'NA'
GROUP BY e.games

-- The sport with most medal entries for region 'Solelaania', ties to the first name.
SELECT e.sport, CAST(count(*) AS BIGINT) AS medals_won
FROM athlete_events e JOIN noc_regions r USING (noc)
WHERE r.region = 'Solelaania' AND e.medal <> 'NA'
GROUP BY e.sport
ORDER BY medals_won DESC, e.sport
LIMIT 1

-- Regions with silver or bronze entries and no gold entry.
SELECT r.region
FROM athlete_events e JOIN noc_regions r USING (noc)
GROUP BY r.region
HAVING count(*) FILTER (WHERE e.medal = 'Gold') = 0
   AND count(*) FILTER (WHERE e.medal IN ('Silver', 'Bronze')) > 0

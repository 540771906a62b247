-- Committee codes missing from the lookup or mapped to no region, with entry counts.
WITH c AS (SELECT noc, CAST(count(*) AS BIGINT) AS entries FROM athlete_events GROUP BY noc)
SELECT c.noc,
       CASE WHEN NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.noc = c.noc) THEN 'missing'
            ELSE 'no_region' END AS status,
       c.entries
FROM c
WHERE NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.noc = c.noc)
   OR NOT EXISTS (SELECT 1 FROM noc_regions r WHERE r.noc = c.noc AND r.region IS NOT NULL)

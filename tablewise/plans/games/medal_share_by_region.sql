-- Each region's medal entries as a percent of all matched medal entries.
WITH g AS (SELECT r.region, CAST(count(*) AS BIGINT) AS medals
           FROM athlete_events e JOIN noc_regions r USING (noc)
           WHERE e.medal IN ('Gold', 'Silver', 'Bronze') GROUP BY r.region),
t AS (SELECT sum(medals) AS total FROM g)
SELECT region, medals,
       CASE WHEN total = 0 THEN NULL
            ELSE CAST((20000 * CAST(medals AS HUGEINT) + total) // (2 * total) AS DOUBLE) / 100 END AS share_pct
FROM g, t

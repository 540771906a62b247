-- Lookup rows whose code is three upper-case ASCII letters and occurs once.
SELECT noc, region, notes FROM noc_regions
WHERE regexp_full_match(noc, '[A-Z]{3}')
  AND noc IN (SELECT noc FROM noc_regions GROUP BY noc HAVING count(*) = 1)

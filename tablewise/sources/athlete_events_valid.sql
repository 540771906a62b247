-- Valid games entries: keys present, known sex and medal text, numeric or 'NA' body
-- measures and games equal to year, a space and season.
SELECT * FROM athlete_events
WHERE id IS NOT NULL AND name IS NOT NULL AND noc IS NOT NULL AND games IS NOT NULL
  AND season IS NOT NULL AND sport IS NOT NULL
  AND coalesce(sex IN ('M', 'F'), false)
  AND coalesce(medal IN ('Gold', 'Silver', 'Bronze', 'NA'), false)
  AND coalesce(age = 'NA' OR regexp_full_match(age, '[0-9]+'), false)
  AND coalesce(height = 'NA' OR regexp_full_match(height, '[0-9]+'), false)
  AND coalesce(weight = 'NA' OR regexp_full_match(weight, '[0-9]+([.][0-9])?'), false)
  AND coalesce(games = CAST(year AS VARCHAR) || ' ' || season, false)

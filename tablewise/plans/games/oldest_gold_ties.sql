-- Every gold entry at the greatest known age.
WITH c AS (
    SELECT *, CAST(age AS BIGINT) AS a FROM athlete_events
    WHERE medal = 'Gold' AND regexp_full_match(age, '[0-9]+')
)
SELECT id, name, sex, age, height, weight, team, noc, games, year, season, city, sport, event, medal,
       CAST(1 AS INTEGER) AS d_rnk
FROM c WHERE a = (SELECT max(a) FROM c)

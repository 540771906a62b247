-- The two oldest gold entries of known age, ties cut by the other columns in table order.
SELECT id, name, sex, age, height, weight, team, noc, games, year, season, city, sport, event, medal
FROM athlete_events
WHERE medal = 'Gold' AND regexp_full_match(age, '[0-9]+')
ORDER BY CAST(age AS BIGINT) DESC, id, name, sex, height, weight, team, noc, games, year,
         season, city, sport, event, medal
LIMIT 2

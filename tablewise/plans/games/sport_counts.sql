-- Distinct sports per games.
SELECT games, CAST(count(DISTINCT sport) AS BIGINT) AS no_of_games_played
FROM athlete_events GROUP BY games

-- Committees that won each medal, per event and games.
SELECT games, sport, event,
       coalesce(list_sort(list(DISTINCT noc) FILTER (medal = 'Gold')), []) AS gold,
       coalesce(list_sort(list(DISTINCT noc) FILTER (medal = 'Silver')), []) AS silver,
       coalesce(list_sort(list(DISTINCT noc) FILTER (medal = 'Bronze')), []) AS bronze
FROM athlete_events WHERE medal IN ('Gold', 'Silver', 'Bronze')
GROUP BY ALL

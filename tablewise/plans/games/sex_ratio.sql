-- Male to female entries with a name, rounded half away from zero on integers.
WITH c AS (
    SELECT count(*) FILTER (WHERE sex = 'M' AND name IS NOT NULL) AS m,
           count(*) FILTER (WHERE sex = 'F' AND name IS NOT NULL) AS f
    FROM athlete_events
)
SELECT CASE WHEN f = 0 THEN NULL ELSE CAST((200 * CAST(m AS HUGEINT) + f) // (2 * f) AS DOUBLE) / 100 END AS ratio
FROM c

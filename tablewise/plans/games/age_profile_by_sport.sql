-- Entries, youngest, oldest and mean age of entries with a whole-number age per sport and sex.
WITH a AS (SELECT sport, sex, CAST(age AS INTEGER) AS age FROM athlete_events
           WHERE regexp_full_match(age, '[0-9]+'))
SELECT sport, sex, CAST(count(*) AS BIGINT) AS entries, min(age) AS min_age, max(age) AS max_age,
       avg(age) AS mean_age
FROM a GROUP BY sport, sex

-- Entries with known or filled age, height and weight, and the rule that filled each.
WITH e AS (
  SELECT row_number() OVER () AS r, id, games, event, year, sport, sex,
         CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN CAST(age AS INT) END AS a,
         CASE WHEN regexp_full_match(height, '[0-9]{1,3}') THEN CAST(height AS INT) END AS h,
         CASE WHEN regexp_full_match(weight, '[0-9]{1,3}([.][0-9])?') THEN CAST(weight AS DECIMAL(4,1)) END AS w
  FROM athlete_events
), y AS (
  SELECT id, year, min(a) AS a, min(h) AS h, min(w) AS w FROM e GROUP BY 1, 2
), near AS (
  SELECT e.r,
         arg_min(y.a + e.year - y.year, abs(e.year - y.year) * 100000 + y.year) FILTER (y.a IS NOT NULL) AS a,
         arg_min(y.h, abs(e.year - y.year) * 100000 + y.year) FILTER (y.h IS NOT NULL) AS h,
         arg_min(y.w, abs(e.year - y.year) * 100000 + y.year) FILTER (y.w IS NOT NULL) AS w
  FROM e JOIN y USING (id) GROUP BY 1
), fit AS (
  SELECT r, CASE WHEN a BETWEEN (SELECT min(a) FROM e) AND (SELECT max(a) FROM e) THEN a END AS a, h, w FROM near
), mid AS (
  SELECT sport, sex, quantile_disc(a, 0.5) AS a, quantile_disc(h, 0.5) AS h, quantile_disc(w, 0.5) AS w
  FROM e GROUP BY 1, 2
)
SELECT e.id, e.games, e.event,
       coalesce(e.a, fit.a, mid.a) AS age,
       CASE WHEN e.a IS NOT NULL THEN 'stored' WHEN fit.a IS NOT NULL THEN 'athlete'
            WHEN mid.a IS NOT NULL THEN 'group' ELSE 'none' END AS age_source,
       coalesce(e.h, fit.h, mid.h) AS height,
       CASE WHEN e.h IS NOT NULL THEN 'stored' WHEN fit.h IS NOT NULL THEN 'athlete'
            WHEN mid.h IS NOT NULL THEN 'group' ELSE 'none' END AS height_source,
       coalesce(e.w, fit.w, mid.w) AS weight,
       CASE WHEN e.w IS NOT NULL THEN 'stored' WHEN fit.w IS NOT NULL THEN 'athlete'
            WHEN mid.w IS NOT NULL THEN 'group' ELSE 'none' END AS weight_source
FROM e LEFT JOIN fit USING (r) LEFT JOIN mid ON mid.sport = e.sport AND mid.sex = e.sex

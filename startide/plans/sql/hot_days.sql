WITH d AS (
  SELECT repo_name, date_trunc('day', hour AT TIME ZONE 'UTC') AS day, CAST(SUM("count") AS BIGINT) AS daily_stars
  FROM hour_store
  WHERE hour >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AND hour < TIMESTAMPTZ '2025-03-10 00:00:00+00'
  GROUP BY 1, 2),
f AS (SELECT *, daily_stars >= 50 AS hot FROM d)
SELECT a.repo_name, a.day, a.daily_stars, a.hot,
       CASE WHEN a.hot THEN (
         SELECT MIN(b.day) FROM f b
         WHERE b.repo_name = a.repo_name AND b.day <= a.day AND b.hot
           AND NOT EXISTS (SELECT 1 FROM f c WHERE c.repo_name = a.repo_name AND NOT c.hot
                           AND c.day > b.day AND c.day < a.day)) END AS run_start
FROM f a

WITH d AS (
  SELECT repo_name, date_trunc('day', hour AT TIME ZONE 'UTC') AS day, SUM("count") AS daily_stars
  FROM hour_store
  WHERE hour >= TIMESTAMPTZ '2025-02-24 00:00:00+00' AND hour < TIMESTAMPTZ '2025-03-10 00:00:00+00'
  GROUP BY 1, 2
  HAVING SUM("count") >= 50),
f AS (SELECT *, day - (ROW_NUMBER() OVER (PARTITION BY repo_name ORDER BY day)) * INTERVAL 1 DAY AS grp FROM d)
SELECT repo_name, CAST(COUNT(*) AS BIGINT) AS streak_len, CAST(SUM(daily_stars) AS BIGINT) AS streak_stars,
       MIN(day) AS streak_start, MAX(day) AS streak_end
FROM f GROUP BY repo_name, grp HAVING COUNT(*) >= 3

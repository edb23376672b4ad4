WITH d AS (
  SELECT repo_name, date_trunc('day', hour AT TIME ZONE 'UTC') AS day, SUM("count") AS stars
  FROM hour_store GROUP BY 1, 2)
SELECT a.day, a.repo_name, CAST(a.stars AS BIGINT) AS today_stars,
       COALESCE(CAST((SELECT SUM(b.stars) FROM d b WHERE b.repo_name = a.repo_name
                 AND b.day >= a.day - INTERVAL 7 DAY AND b.day < a.day) AS DOUBLE), 0.0) / 7.0::DOUBLE AS avg7,
       a.stars / (COALESCE(CAST((SELECT SUM(b.stars) FROM d b WHERE b.repo_name = a.repo_name
                 AND b.day >= a.day - INTERVAL 7 DAY AND b.day < a.day) AS DOUBLE), 0.0) / 7.0::DOUBLE + 1.0::DOUBLE) AS accel
FROM d a

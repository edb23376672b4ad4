WITH t AS (
  SELECT repo_name, CAST(SUM("count") AS BIGINT) AS stars
  FROM hour_store
  WHERE hour >= TIMESTAMPTZ '2025-03-01 00:00:00+00' AND hour < TIMESTAMPTZ '2025-03-08 00:00:00+00'
  GROUP BY repo_name)
SELECT repo_name, stars, CAST(ROW_NUMBER() OVER (ORDER BY stars DESC, repo_name) AS INTEGER) AS rank
FROM t ORDER BY stars DESC, repo_name LIMIT 100

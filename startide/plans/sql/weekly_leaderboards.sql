WITH t AS (
  SELECT date_trunc('week', hour AT TIME ZONE 'UTC') AS week, repo_name, SUM("count") AS stars
  FROM hour_store GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week ORDER BY stars DESC, repo_name) AS rank FROM t)
SELECT week, CAST(rank AS INTEGER) AS rank, repo_name, CAST(stars AS BIGINT) AS stars FROM r WHERE rank <= 10

WITH t AS (
  SELECT date_trunc('day', hour AT TIME ZONE 'UTC') AS day, repo_name, SUM("count") AS stars
  FROM hour_store GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY stars DESC, repo_name) AS rank FROM t)
SELECT day, CAST(rank AS INTEGER) AS rank, repo_name, CAST(stars AS BIGINT) AS stars FROM r WHERE rank <= 10

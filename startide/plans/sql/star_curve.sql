WITH b AS (
  SELECT date_trunc('day', hour AT TIME ZONE 'UTC') AS bucket, SUM("count") AS stars
  FROM hour_store
  WHERE repo_name = 'zentrova/hyperloom'
    AND hour >= TIMESTAMPTZ '2024-12-10 21:30:00+00' AND hour < TIMESTAMPTZ '2025-03-10 21:30:00+00'
  GROUP BY 1)
SELECT bucket, CAST(stars AS BIGINT) AS stars,
       CAST(SUM(stars) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_stars
FROM b

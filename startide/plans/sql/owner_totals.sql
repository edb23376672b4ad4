SELECT substr(repo_name, 1, strpos(repo_name, '/') - 1) AS owner,
       CAST(SUM("count") AS BIGINT) AS stars, CAST(COUNT(DISTINCT repo_name) AS BIGINT) AS repos
FROM hour_store
WHERE hour >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND hour < TIMESTAMPTZ '2025-03-10 00:00:00+00'
  AND strpos(repo_name, '/') > 0
GROUP BY 1

SELECT repo_name, CAST(SUM("count") AS BIGINT) AS stars
FROM hour_store
WHERE hour >= TIMESTAMPTZ '2025-03-03 21:30:00+00' AND hour < TIMESTAMPTZ '2025-03-10 21:30:00+00'
GROUP BY repo_name
HAVING SUM("count") >= 30

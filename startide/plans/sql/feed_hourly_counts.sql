SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, repo_name, CAST(COUNT(*) AS BIGINT) AS "count"
FROM star_feed
WHERE repo_name IS NOT NULL AND repo_name <> ''
GROUP BY 1, 2

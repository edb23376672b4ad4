SELECT repo_name, date_trunc('day', hour AT TIME ZONE 'UTC') AS bucket, CAST(SUM("count") AS BIGINT) AS stars
FROM hour_store
GROUP BY 1, 2

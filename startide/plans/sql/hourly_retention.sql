SELECT hour, CAST(COUNT(*) AS BIGINT) AS row_count
FROM hour_store
WHERE hour < TIMESTAMPTZ '2024-03-10 21:30:00+00'
GROUP BY hour

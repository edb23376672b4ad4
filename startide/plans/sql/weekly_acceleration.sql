SELECT repo_name, CAST(sum(count) FILTER (hour >= TIMESTAMP '2025-03-03') AS BIGINT) AS week_stars,
       coalesce(sum(count) FILTER (hour < TIMESTAMP '2025-03-03'), 0) / 4.0::DOUBLE AS avg4,
       week_stars / (avg4 + 1.0::DOUBLE) AS accel
FROM hour_store
WHERE hour >= TIMESTAMP '2025-02-03' AND hour < TIMESTAMP '2025-03-10'
GROUP BY repo_name
HAVING week_stars IS NOT NULL

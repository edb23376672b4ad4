SELECT repo_name, CAST(SUM("count") AS BIGINT) AS week_stars, SUM("count") / 7.0::DOUBLE AS avg7
FROM hour_store
WHERE hour >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND hour < TIMESTAMPTZ '2025-03-10 00:00:00+00'
GROUP BY repo_name

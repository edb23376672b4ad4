SELECT date_trunc('week', hour) AS week, count(DISTINCT hour) AS hours, count(*) AS row_count, CAST(sum(count) AS BIGINT) AS stars
FROM hour_store
WHERE date_trunc('week', hour) + INTERVAL 7 DAY <= TIMESTAMPTZ '2025-03-10 21:30:00+00' - INTERVAL 7 DAY
GROUP BY 1

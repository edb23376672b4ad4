WITH first AS (SELECT repo_name, min(hour) AS first_hour FROM hour_store GROUP BY 1)
SELECT repo_name, first_hour,
       CAST(sum(CASE WHEN hour < first_hour + INTERVAL 168 HOUR THEN count END) AS BIGINT) AS week_stars,
       CAST(sum(count) AS BIGINT) AS stars
FROM hour_store JOIN first USING (repo_name) GROUP BY 1, 2

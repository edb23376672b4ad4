WITH dates AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2025-02-15', DATE '2025-03-08', INTERVAL 1 DAY) g(d)),
days AS (SELECT CAST(hour AS DATE) AS day, repo_name, sum(count) AS stars,
                sum(CASE WHEN date_part('hour', hour) < 21 THEN count END) AS early FROM hour_store GROUP BY 1, 2),
accel AS (
  SELECT d, repo_name FROM (
    SELECT d, t.repo_name, row_number() OVER (PARTITION BY d ORDER BY t.early / (coalesce(sum(b.stars), 0) / 7.0::DOUBLE + 1) DESC, t.repo_name) AS place
    FROM dates JOIN days t ON t.day = d AND t.early >= 20
    LEFT JOIN days b ON b.repo_name = t.repo_name AND b.day >= d - 7 AND b.day < d GROUP BY d, t.repo_name, t.early) WHERE place <= 50),
tops AS (SELECT day, repo_name FROM days QUALIFY row_number() OVER (PARTITION BY day ORDER BY stars DESC, repo_name) <= 50),
fresh AS (SELECT * FROM accel a WHERE NOT EXISTS (SELECT 1 FROM tops y WHERE y.day = a.d - 1 AND y.repo_name = a.repo_name)),
newcomers AS (SELECT d, n.repo_name FROM dates JOIN tops n ON n.day = d + 1
              WHERE NOT EXISTS (SELECT 1 FROM tops y WHERE y.day = d - 1 AND y.repo_name = n.repo_name))
SELECT d AS report_date, (SELECT count(*) FROM accel a WHERE a.d = dates.d) AS board_size,
       (SELECT count(*) FROM fresh f WHERE f.d = dates.d) AS fresh, (SELECT count(*) FROM newcomers n WHERE n.d = dates.d) AS newcomers,
       (SELECT count(*) FROM fresh f JOIN newcomers n USING (d, repo_name) WHERE f.d = dates.d) AS hits
FROM dates

WITH t AS (SELECT repo_name, CAST(SUM("count") AS BIGINT) AS stars FROM hour_store
      WHERE hour >= TIMESTAMPTZ '2025-03-03 21:30:00+00' AND hour < TIMESTAMPTZ '2025-03-10 21:30:00+00'
      GROUP BY repo_name HAVING SUM("count") >= 30),
lk AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY repo_name ORDER BY looked_up_at DESC, lookup_id DESC) AS rn
             FROM repo_lookups WHERE looked_up_at <= TIMESTAMPTZ '2025-03-10 21:30:00+00') WHERE rn = 1)
SELECT t.repo_name, t.stars FROM t LEFT JOIN lk l USING (repo_name)
WHERE strpos(t.repo_name, '/') = 0 OR l.created_at IS NULL

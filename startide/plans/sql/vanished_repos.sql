WITH lk AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY repo_name ORDER BY looked_up_at DESC, lookup_id DESC) AS rn
             FROM repo_lookups WHERE looked_up_at <= TIMESTAMPTZ '2025-03-10 21:30:00+00') WHERE rn = 1),
f AS (SELECT repo_name, MAX(looked_up_at) AS last_found_at FROM repo_lookups
      WHERE looked_up_at <= TIMESTAMPTZ '2025-03-10 21:30:00+00' AND status = 'found' GROUP BY repo_name),
s AS (SELECT repo_name, SUM("count") AS stars FROM hour_store
      WHERE hour >= TIMESTAMPTZ '2025-03-03 21:30:00+00' AND hour < TIMESTAMPTZ '2025-03-10 21:30:00+00' GROUP BY repo_name)
SELECT l.repo_name, f.last_found_at, l.looked_up_at AS gone_at, CAST(COALESCE(s.stars, 0) AS BIGINT) AS stars
FROM lk l JOIN f USING (repo_name) LEFT JOIN s USING (repo_name)
WHERE l.status = 'not_found'

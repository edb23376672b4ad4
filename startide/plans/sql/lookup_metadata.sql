WITH n AS (SELECT DISTINCT repo_name FROM hour_store),
lk AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY repo_name ORDER BY looked_up_at DESC, lookup_id DESC) AS rn
             FROM repo_lookups WHERE looked_up_at <= TIMESTAMPTZ '2025-03-10 21:30:00+00') WHERE rn = 1)
SELECT n.repo_name,
       CASE WHEN strpos(n.repo_name, '/') = 0 THEN 'invalid' ELSE l.status END AS status,
       CASE WHEN strpos(n.repo_name, '/') > 0 AND l.status = 'found' THEN CASE WHEN regexp_matches(trim(l.created_at), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
                   THEN TRY_CAST(trim(l.created_at) AS TIMESTAMPTZ) END END AS created_at,
       CASE WHEN strpos(n.repo_name, '/') > 0 AND l.status = 'found' THEN l.stargazer_count END AS current_star_count
FROM n LEFT JOIN lk l USING (repo_name)

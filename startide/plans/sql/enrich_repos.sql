WITH u AS (
  SELECT fetch_id FROM (
    SELECT fetch_id, ROW_NUMBER() OVER (PARTITION BY archive ORDER BY attempted_at DESC, fetch_id DESC) AS rn
    FROM archive_fetches WHERE http_status = 200 AND gzip_complete) WHERE rn = 1),
l AS (SELECT * FROM archive_lines WHERE fetch_id IN (SELECT fetch_id FROM u)),
p AS (
  SELECT fetch_id, line_no, archive, line,
         CAST(strptime(substr(archive, 1, 10), '%Y-%m-%d') AS TIMESTAMP)
           + to_hours(CAST(split_part(split_part(archive, '.', 1), '-', 4) AS INTEGER)) AS hour,
         COALESCE(CASE WHEN json_valid(line) THEN json_type(line) END = 'OBJECT', false) AS is_object
  FROM l),
q AS (SELECT *, CASE WHEN is_object THEN line END AS j FROM p),
e AS (
  SELECT *,
    CASE WHEN is_object AND json_type(j, '$.type') = 'VARCHAR' THEN json_extract_string(j, '$.type') END AS type,
    CASE WHEN is_object AND json_type(j, '$.repo') = 'OBJECT' AND json_type(j, '$.repo.name') = 'VARCHAR'
         THEN json_extract_string(j, '$.repo.name') END AS repo_name,
    CASE WHEN is_object AND json_type(j, '$.actor') = 'OBJECT' AND json_type(j, '$.actor.login') = 'VARCHAR'
         THEN json_extract_string(j, '$.actor.login') END AS actor_login,
    CASE WHEN is_object AND json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS event_id
  FROM q),
s AS (SELECT * FROM e WHERE is_object AND type = 'WatchEvent' AND repo_name <> ''),
hs AS (SELECT hour AT TIME ZONE 'UTC' AS hour, repo_name, "count" FROM hour_store),
hc AS (SELECT hour, repo_name, CAST(COUNT(*) AS BIGINT) AS "count" FROM s GROUP BY 1, 2)
, m AS (SELECT hour, repo_name, "count" FROM hs WHERE hour >= TIMESTAMP '2025-03-09 21:00:00' AND hour < TIMESTAMP '2025-03-10 21:00:00'
  UNION ALL SELECT hour, repo_name, "count" FROM hc WHERE hour >= TIMESTAMP '2025-03-09 21:00:00' AND hour < TIMESTAMP '2025-03-10 21:00:00' AND hour NOT IN (SELECT hour FROM hs WHERE hour >= TIMESTAMP '2025-03-09 21:00:00' AND hour < TIMESTAMP '2025-03-10 21:00:00')),
t AS (SELECT repo_name, SUM("count") AS star_count FROM m GROUP BY repo_name)
, tw AS (SELECT repo_name, CAST(star_count AS BIGINT) AS star_count,
       CAST(ROW_NUMBER() OVER (ORDER BY star_count DESC, repo_name) AS INTEGER) AS rank
FROM t ORDER BY star_count DESC, repo_name LIMIT 1000),
lk AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY repo_name ORDER BY looked_up_at DESC, lookup_id DESC) AS rn
             FROM repo_lookups WHERE looked_up_at <= TIMESTAMPTZ '2025-03-10 21:30:00+00') WHERE rn = 1)
SELECT tw.repo_name, tw.star_count,
       CASE WHEN strpos(tw.repo_name, '/') > 0 AND l.status = 'found' THEN CASE WHEN regexp_matches(trim(l.created_at), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
                   THEN TRY_CAST(trim(l.created_at) AS TIMESTAMPTZ) END END AS created_at,
       CASE WHEN strpos(tw.repo_name, '/') > 0 AND l.status = 'found' THEN l.stargazer_count END AS current_star_count
FROM tw LEFT JOIN lk l USING (repo_name)

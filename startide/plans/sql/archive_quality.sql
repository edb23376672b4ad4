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
s AS (SELECT * FROM e WHERE is_object AND type = 'WatchEvent' AND repo_name <> '')
SELECT f.archive, f.fetch_id,
  CAST(COUNT(e.line_no) AS BIGINT) AS lines,
  CAST(COALESCE(SUM(CASE WHEN NOT e.is_object THEN 1 ELSE 0 END), 0) AS BIGINT) AS malformed,
  CAST(COUNT(e.line_no) - COALESCE(SUM(CASE WHEN NOT e.is_object THEN 1 ELSE 0 END), 0) AS BIGINT) AS events,
  CAST(COALESCE(SUM(CASE WHEN e.is_object AND e.type = 'WatchEvent' AND e.repo_name <> '' THEN 1 ELSE 0 END), 0) AS BIGINT) AS star_events,
  CAST(COALESCE(SUM(CASE WHEN e.is_object AND e.type = 'WatchEvent' AND COALESCE(e.repo_name <> '', false) = false THEN 1 ELSE 0 END), 0) AS BIGINT) AS unnamed_stars,
  CAST(COUNT(e.line_no) - COALESCE(SUM(CASE WHEN NOT e.is_object THEN 1 ELSE 0 END), 0)
       - COALESCE(SUM(CASE WHEN e.is_object AND e.type = 'WatchEvent' AND e.repo_name <> '' THEN 1 ELSE 0 END), 0)
       - COALESCE(SUM(CASE WHEN e.is_object AND e.type = 'WatchEvent' AND COALESCE(e.repo_name <> '', false) = false THEN 1 ELSE 0 END), 0) AS BIGINT) AS other_events
FROM (SELECT a.archive, a.fetch_id FROM archive_fetches a WHERE a.fetch_id IN (SELECT fetch_id FROM u)) f
LEFT JOIN e ON e.fetch_id = f.fetch_id
GROUP BY f.archive, f.fetch_id

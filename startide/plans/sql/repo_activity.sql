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
  FROM q)
SELECT repo_name, count(*) FILTER (WHERE type = 'WatchEvent') AS stars, count(*) FILTER (WHERE type = 'PushEvent') AS pushes,
       count(*) FILTER (WHERE type = 'PullRequestEvent') AS pull_requests, count(*) FILTER (WHERE type = 'IssuesEvent') AS issues,
       count(*) FILTER (WHERE type = 'ForkEvent') AS forks,
       count(DISTINCT CASE WHEN type IN ('PushEvent', 'PullRequestEvent') AND actor_login <> '' THEN actor_login END) AS contributors
FROM e WHERE repo_name <> '' GROUP BY 1 HAVING count(*) FILTER (WHERE type = 'WatchEvent') > 0

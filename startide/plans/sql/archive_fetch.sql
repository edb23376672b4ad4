WITH u AS (
  SELECT archive, fetch_id FROM (
    SELECT archive, fetch_id, ROW_NUMBER() OVER (PARTITION BY archive ORDER BY attempted_at DESC, fetch_id DESC) AS rn
    FROM archive_fetches WHERE http_status = 200 AND gzip_complete) WHERE rn = 1),
a AS (
  SELECT archive, MIN(hour) AS hour, CAST(COUNT(*) AS BIGINT) AS attempts,
         BOOL_OR(COALESCE(http_status = 200, false)) AS any_200,
         BOOL_AND(COALESCE(http_status = 404, false)) AS all_404
  FROM archive_fetches GROUP BY archive)
SELECT a.archive, a.hour,
       CASE WHEN u.fetch_id IS NOT NULL THEN 'ok' WHEN any_200 THEN 'damaged'
            WHEN all_404 THEN 'not_found' ELSE 'error' END AS status,
       u.fetch_id, a.attempts
FROM a LEFT JOIN u USING (archive)

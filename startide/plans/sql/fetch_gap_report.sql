WITH h AS (SELECT * FROM generate_series(TIMESTAMP '2025-03-08 00:00:00', TIMESTAMP '2025-03-10 20:00:00', INTERVAL 1 HOUR) t(hour)),
st AS (SELECT DISTINCT hour AT TIME ZONE 'UTC' AS hour FROM hour_store),
u AS (SELECT DISTINCT archive FROM archive_fetches WHERE http_status = 200 AND gzip_complete),
a AS (SELECT archive, BOOL_OR(COALESCE(http_status = 200, false)) AS any_200,
             BOOL_AND(COALESCE(http_status = 404, false)) AS all_404 FROM archive_fetches GROUP BY archive),
o AS (SELECT a.archive, CASE WHEN a.archive IN (SELECT archive FROM u) THEN 'ok' WHEN any_200 THEN 'damaged'
                             WHEN all_404 THEN 'not_found' ELSE 'error' END AS fetch_status FROM a),
r AS (SELECT h.hour, h.hour IN (SELECT hour FROM st) AS stored, COALESCE(o.fetch_status, 'never') AS fetch_status,
             TIMESTAMP '2025-03-10 21:30:00' - h.hour >= INTERVAL 2 HOUR AS final
      FROM h LEFT JOIN o ON o.archive = strftime(h.hour, '%Y-%m-%d-') || CAST(hour(h.hour) AS VARCHAR) || '.json.gz')
SELECT hour, stored, fetch_status, final,
       CASE WHEN stored THEN 'stored' WHEN fetch_status <> 'ok' THEN 'refetch' WHEN NOT final THEN 'wait' ELSE 'ingest' END AS state
FROM r

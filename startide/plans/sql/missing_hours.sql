WITH h AS (SELECT * FROM generate_series(TIMESTAMP '2025-03-09 21:00:00', TIMESTAMP '2025-03-10 20:00:00', INTERVAL 1 HOUR) t(hour)),
st AS (SELECT DISTINCT hour AT TIME ZONE 'UTC' AS hour FROM hour_store)
SELECT h.hour, strftime(h.hour, '%Y-%m-%d-') || CAST(hour(h.hour) AS VARCHAR) || '.json.gz' AS archive,
       h.hour IN (SELECT hour FROM st) AS stored,
       TIMESTAMP '2025-03-10 21:30:00' - h.hour >= INTERVAL 2 HOUR AS final
FROM h

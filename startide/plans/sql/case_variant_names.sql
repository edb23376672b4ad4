WITH n AS (SELECT repo_name, lower(repo_name) AS folded, CAST(SUM("count") AS BIGINT) AS stars
           FROM hour_store GROUP BY repo_name),
v AS (SELECT *, COUNT(*) OVER (PARTITION BY folded) AS variants FROM n)
SELECT repo_name, folded, CAST(variants AS BIGINT) AS variants, stars FROM v WHERE variants >= 2

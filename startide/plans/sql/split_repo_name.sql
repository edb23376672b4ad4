SELECT DISTINCT repo_name,
       CASE WHEN strpos(repo_name, '/') > 0 THEN substr(repo_name, 1, strpos(repo_name, '/') - 1) END AS owner,
       CASE WHEN strpos(repo_name, '/') > 0 THEN substr(repo_name, strpos(repo_name, '/') + 1) END AS name
FROM hour_store

SELECT arg_min(path, (landed_at, path)) AS first_path, count(*) AS files, count(DISTINCT capital) AS capitals
FROM bronze_files GROUP BY content HAVING count(*) > 1

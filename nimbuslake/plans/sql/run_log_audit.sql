WITH a AS (SELECT DISTINCT ON (run_id, attempt) * FROM ingest_runs),
last AS (SELECT run_id, arg_max(status, attempt) AS status, arg_max(last_ingestion_at, attempt) AS mark,
                bool_or(last_ingestion_at IS NULL AND attempt = (SELECT max(attempt) FROM a b WHERE b.run_id = a.run_id)) AS no_mark,
                count(*) AS attempts FROM a GROUP BY run_id),
b AS (SELECT min(run_id) AS lo, max(run_id) AS hi FROM a)
SELECT run_id, 'retried' AS issue FROM last WHERE attempts > 1
UNION ALL SELECT run_id, 'failed_final' FROM last WHERE status = 'failed'
UNION ALL SELECT DISTINCT run_id, 'partial_write' FROM a WHERE status = 'failed' AND len(coalesce(tables_done, [])) > 0
  AND NOT (list_contains(tables_done, 'climate') AND list_contains(tables_done, 'weather') AND list_contains(tables_done, 'alert'))
UNION ALL SELECT DISTINCT run_id, 'unfinished' FROM a WHERE status = 'running' OR finished_at IS NULL
UNION ALL SELECT run_id, 'no_mark' FROM last WHERE no_mark
UNION ALL SELECT r.run_id, 'missing' FROM (SELECT unnest(range(lo, hi + 1)) AS run_id FROM b) r WHERE r.run_id NOT IN (SELECT run_id FROM a)

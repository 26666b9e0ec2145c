WITH a AS (SELECT DISTINCT ON (run_id, attempt) * FROM ingest_runs),
d AS (SELECT CAST(make_timestamp(epoch_us(started_at) - 10800000000) AS DATE) AS day, run_id, status, rows_read,
             (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 AS secs FROM a),
r AS (SELECT day, secs, row_number() OVER (PARTITION BY day ORDER BY secs) AS k, count(secs) OVER (PARTITION BY day) AS n
      FROM d WHERE secs IS NOT NULL),
p AS (SELECT day, min(secs) FILTER (WHERE k >= ceil(0.95 * n)) AS p95 FROM r GROUP BY day)
SELECT d.day, count(*) AS attempts, count(DISTINCT run_id) AS runs, count(*) FILTER (WHERE status = 'failed') AS failed_attempts,
  sum(rows_read) FILTER (WHERE status = 'success') AS rows_read, any_value(p.p95) AS p95_duration_seconds
FROM d LEFT JOIN p ON p.day = d.day GROUP BY d.day

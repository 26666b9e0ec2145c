SELECT run_id, attempt, last_ingestion_at, mark_epoch FROM (
  SELECT run_id, attempt, last_ingestion_at,
    epoch_us(CAST(last_ingestion_at AS TIMESTAMP)) // 1000000 + 10800 AS mark_epoch
  FROM ingest_runs WHERE status = 'success' AND last_ingestion_at IS NOT NULL)
ORDER BY mark_epoch DESC, run_id DESC, attempt DESC LIMIT 1

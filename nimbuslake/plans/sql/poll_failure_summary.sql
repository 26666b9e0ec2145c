SELECT CAST(make_timestamp(epoch_us(requested_at) - 10800000000) AS DATE) AS day,
  coalesce(CAST(status_code AS VARCHAR), 'timeout') AS status, count(*) AS failed_calls,
  count(DISTINCT poll_id) AS failed_polls, count(DISTINCT location_name) AS places
FROM poll_responses WHERE status_code IS NULL OR status_code <> 200 GROUP BY ALL

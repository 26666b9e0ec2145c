WITH p AS (SELECT location_name, CAST(make_timestamp(epoch_us(requested_at) - 10800000000) AS DATE) AS day, status_code, latency_ms FROM poll_responses),
r AS (SELECT location_name, day, latency_ms, row_number() OVER (PARTITION BY location_name, day ORDER BY latency_ms) AS k,
        count(latency_ms) OVER (PARTITION BY location_name, day) AS n FROM p WHERE latency_ms IS NOT NULL),
q AS (SELECT location_name, day, min(latency_ms) FILTER (WHERE k >= ceil(0.95 * n)) AS p95 FROM r GROUP BY ALL)
SELECT p.location_name, p.day, count(*) AS calls, count(*) FILTER (WHERE status_code IS NULL) AS timeouts,
  avg(latency_ms) AS avg_latency_ms, CAST(any_value(q.p95) AS INTEGER) AS p95_latency_ms
FROM p LEFT JOIN q ON q.location_name = p.location_name AND q.day = p.day GROUP BY p.location_name, p.day

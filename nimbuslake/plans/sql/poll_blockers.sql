WITH outcomes AS (
  SELECT poll_id, location_name, arg_max(coalesce(status_code, 0), call_id) = 200 AS ok, arg_max(requested_at, call_id) AS sent
  FROM recorded_calls GROUP BY ALL),
judged AS (
  SELECT *, count(*) FILTER (WHERE NOT ok) OVER (PARTITION BY poll_id) AS failures, max(sent) FILTER (WHERE ok) OVER (PARTITION BY location_name) AS last_ok
  FROM outcomes)
SELECT location_name, count(*) AS polls, count(*) FILTER (WHERE NOT ok) AS failed_polls,
  count(*) FILTER (WHERE NOT ok AND failures = 1) AS blocked_alone, min(sent) FILTER (WHERE NOT ok AND (last_ok IS NULL OR sent > last_ok)) AS failing_since
FROM judged GROUP BY location_name

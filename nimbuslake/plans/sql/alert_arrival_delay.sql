WITH f AS (
  SELECT event, first_seen - start AS delay FROM (
    SELECT capital, a.sender_name AS sender_name, a.event AS event, a.start AS start, a."end" AS "end", min(dt) AS first_seen
    FROM (SELECT capital, o."current".dt AS dt, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL)
    WHERE a.start IS NOT NULL
    GROUP BY capital, a.sender_name, a.event, a.start, a."end")),
r AS (SELECT event, delay, row_number() OVER (PARTITION BY event ORDER BY delay) AS k, count(*) OVER (PARTITION BY event) AS n FROM f)
SELECT event, max(n) AS alerts, min(delay) FILTER (WHERE k >= ceil(0.5 * n)) AS p50_delay_seconds,
  min(delay) FILTER (WHERE k >= ceil(0.95 * n)) AS p95_delay_seconds, max(delay) AS max_delay_seconds
FROM r GROUP BY event

WITH d AS (SELECT capital, epoch_us(landed_at) // 1000000 - o."current".dt AS delay FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o),
r AS (SELECT capital, delay, row_number() OVER (PARTITION BY capital ORDER BY delay) AS k, count(*) OVER (PARTITION BY capital) AS n FROM d)
SELECT capital, max(n) AS observations, min(delay) FILTER (WHERE k >= ceil(0.5 * n)) AS p50_delay,
  min(delay) FILTER (WHERE k >= ceil(0.95 * n)) AS p95_delay, max(delay) AS max_delay FROM r GROUP BY capital

SELECT capital, prev AS gap_start, dt AS gap_end, dt - prev AS gap_seconds FROM (
  SELECT capital, dt, lag(dt) OVER (PARTITION BY capital ORDER BY dt) AS prev
  FROM (SELECT DISTINCT capital, o."current".dt AS dt FROM observations o WHERE o."current".dt IS NOT NULL)
) WHERE dt - prev > 10800

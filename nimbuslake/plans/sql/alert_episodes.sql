SELECT capital, event, min(start) AS episode_start, max("end") AS episode_end, count(*) AS intervals FROM (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR start > prior_end THEN 1 ELSE 0 END) OVER (PARTITION BY capital, event ORDER BY start, "end") AS ep FROM (
    SELECT *, max("end") OVER (PARTITION BY capital, event ORDER BY start, "end" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end FROM (
      SELECT DISTINCT capital, a.event AS event, a.start AS start, a."end" AS "end" FROM (SELECT capital, o."current".dt AS dt, landed_at, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL)
      WHERE a.start IS NOT NULL AND a."end" IS NOT NULL AND a.start < a."end")))
GROUP BY capital, event, ep

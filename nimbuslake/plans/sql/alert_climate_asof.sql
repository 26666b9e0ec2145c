SELECT i.capital, i.sender_name, i.event, i.start, i."end", p.dt AS obs_dt, p.temp, p.humidity
FROM (SELECT DISTINCT capital, a.sender_name AS sender_name, a.event AS event, a.start AS start, a."end" AS "end" FROM (SELECT capital, o."current".dt AS dt, landed_at, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL)) i LEFT JOIN (
  SELECT capital, o."current".dt AS dt, max(CASE WHEN (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN NULL ELSE o."current".temp END) AS temp, max(o."current".humidity) AS humidity
  FROM observations o WHERE o."current".dt IS NOT NULL GROUP BY capital, o."current".dt) p
ON p.capital = i.capital AND p.dt = (SELECT max(o."current".dt) FROM observations o WHERE o.capital = i.capital AND o."current".dt <= i.start)

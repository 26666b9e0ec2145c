WITH pts AS (SELECT capital, o."current".dt AS dt, avg(o."current".humidity) AS h FROM observations o WHERE o."current".dt IS NOT NULL GROUP BY capital, o."current".dt),
g AS (SELECT capital, dt FROM pts WHERE h IS NULL),
b AS (SELECT g.capital, g.dt,
  (SELECT max(p.dt) FROM pts p WHERE p.capital = g.capital AND p.dt < g.dt AND p.h IS NOT NULL) AS pdt,
  (SELECT min(p.dt) FROM pts p WHERE p.capital = g.capital AND p.dt > g.dt AND p.h IS NOT NULL) AS ndt FROM g)
SELECT b.capital, b.dt, CASE WHEN hp.h IS NOT NULL AND hn.h IS NOT NULL THEN hp.h + (hn.h - hp.h) * (b.dt - b.pdt) / (b.ndt - b.pdt)
  ELSE coalesce(hp.h, hn.h) END AS humidity_filled
FROM b LEFT JOIN pts hp ON hp.capital = b.capital AND hp.dt = b.pdt LEFT JOIN pts hn ON hn.capital = b.capital AND hn.dt = b.ndt

SELECT capital, min(dt) AS spell_start, max(dt) AS spell_end, count(*) AS rainy_observations, max(r) AS max_rain_1h FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR dt - prev > 3600 THEN 1 ELSE 0 END) OVER (PARTITION BY capital ORDER BY dt) AS spell FROM (
    SELECT capital, dt, r, lag(dt) OVER (PARTITION BY capital ORDER BY dt) AS prev FROM (
      SELECT capital, o."current".dt AS dt, max(o."current".rain['1h']) AS r FROM observations o WHERE o."current".dt IS NOT NULL AND o."current".rain['1h'] > 0 GROUP BY capital, o."current".dt)))
GROUP BY capital, spell

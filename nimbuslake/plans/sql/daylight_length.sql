SELECT capital, day, max(sunset - sunrise) AS daylight_seconds FROM (
  SELECT capital, day, dt, sunset, sunrise, max(dt) OVER (PARTITION BY capital, day) AS last_dt FROM (
    SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, o."current".dt AS dt, o."current".sunset AS sunset, o."current".sunrise AS sunrise FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o
    WHERE o."current".sunrise IS NOT NULL AND o."current".sunset IS NOT NULL)
) WHERE dt = last_dt GROUP BY capital, day

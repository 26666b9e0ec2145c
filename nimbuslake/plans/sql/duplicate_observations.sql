SELECT capital, "current".dt AS dt, landed_at, copies FROM (SELECT *, count(*) OVER (PARTITION BY alerts, "current", lat, lon, timezone, timezone_offset, capital, "date", landed_at) AS copies, row_number() OVER (PARTITION BY alerts, "current", lat, lon, timezone, timezone_offset, capital, "date", landed_at) AS rn FROM observations) WHERE copies > 1 AND rn = 1

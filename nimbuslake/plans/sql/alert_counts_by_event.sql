SELECT event, CAST(make_timestamp((start - 10800) * 1000000) AS DATE) AS start_day, count(*) AS alerts, count(DISTINCT capital) AS capitals FROM (SELECT DISTINCT capital, a.sender_name AS sender_name, a.event AS event, a.start AS start, a."end" AS "end" FROM (SELECT capital, o."current".dt AS dt, landed_at, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL)) WHERE start IS NOT NULL GROUP BY ALL

SELECT capital, CAST(make_timestamp((dt - 10800) * 1000000) AS DATE) AS day, count(*) AS expired_elements,
  count(DISTINCT (a.sender_name, a.event, a.start, a."end")) AS expired_alerts, max(dt - a."end") AS max_seconds_past_end
FROM (SELECT capital, o."current".dt AS dt, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL)
WHERE a."end" IS NOT NULL AND dt > a."end"
GROUP BY ALL

SELECT capital, sender_name, event, start, "end", min(dt) AS first_seen_dt, max(dt) AS last_seen_dt, count(*) AS observations,
  arg_max(description, dt) AS description FROM (
  SELECT capital, a.sender_name AS sender_name, a.event AS event, a.start AS start, a."end" AS "end", dt, min(a.description) AS description
  FROM (SELECT capital, o."current".dt AS dt, landed_at, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL) GROUP BY ALL) GROUP BY capital, sender_name, event, start, "end"

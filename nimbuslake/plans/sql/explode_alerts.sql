SELECT capital, dt, a.sender_name AS sender_name, a.event AS event, a.start AS start, a."end" AS "end", a.description AS description, a.tags AS tags FROM (SELECT capital, o."current".dt AS dt, unnest(o.alerts) AS a FROM observations o)

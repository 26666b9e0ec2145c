SELECT strftime(make_timestamp((dt - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS dt, a.sender_name AS sender_name, a.event AS event, strftime(make_timestamp((a.start - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS start, strftime(make_timestamp((a."end" - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS "end", a.description AS description, coalesce(array_to_string(list_filter(a.tags, lambda t: t IS NOT NULL), ' '), '') AS tags, capital, CAST(make_timestamp((dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((dt - 10800) * 1000000)) AS INTEGER) AS hour FROM (SELECT capital, o."current".dt AS dt, landed_at, unnest(o.alerts) AS a FROM observations o WHERE o."current".dt IS NOT NULL)

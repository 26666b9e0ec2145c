SELECT capital, dt, a.event AS event, a.start AS start, coalesce(array_to_string(list_filter(a.tags, lambda t: t IS NOT NULL), ' '), '') AS tags FROM (SELECT capital, o."current".dt AS dt, unnest(o.alerts) AS a FROM observations o)

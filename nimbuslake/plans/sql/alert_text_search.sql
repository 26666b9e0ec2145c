SELECT capital, dt, a.sender_name AS sender_name, a.event AS event, a.start AS start
FROM (SELECT capital, o."current".dt AS dt, unnest(o.alerts) AS a FROM observations o)
WHERE a.description IS NOT NULL AND contains(strip_accents(lower(nfc_normalize(a.description))), 'alagamento')

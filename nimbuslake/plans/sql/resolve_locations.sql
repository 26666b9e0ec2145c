SELECT n.location_name, l.location_id, l.latitude, l.longitude
FROM (SELECT DISTINCT location_name FROM poll_responses) n LEFT JOIN locations l ON l.name = n.location_name

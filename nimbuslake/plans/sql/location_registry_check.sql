SELECT location_id, issue FROM (
  SELECT location_id, 'missing_coordinates' AS issue FROM locations WHERE latitude IS NULL OR longitude IS NULL
  UNION ALL SELECT location_id, 'out_of_range' FROM locations WHERE latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
  UNION ALL SELECT location_id, 'missing_zone' FROM locations WHERE tz_name IS NULL
  UNION ALL SELECT location_id, 'duplicate_name' FROM locations l WHERE (SELECT count(*) FROM locations m WHERE m.name = l.name) > 1
)

WITH v AS (SELECT location_id, latitude, longitude FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
           AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
d AS (SELECT a.location_id, b.location_id AS nearest_id,
  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
  FROM v a JOIN v b ON a.location_id <> b.location_id)
SELECT location_id, nearest_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY distance_km, nearest_id) AS rn FROM d) WHERE rn = 1

WITH place AS (
  SELECT name, location_id, radians(latitude) AS la, radians(longitude) AS lo FROM locations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY location_id DESC) = 1),
near AS (
  SELECT a.name AS capital, b.name AS neighbour FROM place a JOIN place b ON a.location_id <> b.location_id
  QUALIFY row_number() OVER (PARTITION BY a.location_id ORDER BY
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2)))), b.location_id) <= 5),
days AS (
  SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, avg(o."current".temp) AS avg_temp
  FROM (SELECT DISTINCT * FROM observations) o
  WHERE o."current".dt IS NOT NULL AND o."current".temp IS NOT NULL AND (isfinite(o."current".temp) OR isinf(o."current".temp)) AND capital IN (SELECT name FROM place)
  GROUP BY ALL)
SELECT d.capital, d.day, any_value(d.avg_temp) AS avg_temp, count(n.avg_temp) AS neighbours, avg(n.avg_temp) AS neighbour_temp,
  any_value(d.avg_temp) - avg(n.avg_temp) AS difference
FROM days d LEFT JOIN near ON near.capital = d.capital LEFT JOIN days n ON n.capital = near.neighbour AND n.day = d.day
GROUP BY d.capital, d.day

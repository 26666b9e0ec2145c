SELECT c.capital, c.rows,
  (SELECT min(name) FROM locations l WHERE lower(trim(l.name)) = lower(trim(c.capital))) AS near_name
FROM (SELECT capital, count(*) AS rows FROM observations GROUP BY capital) c
WHERE NOT EXISTS (SELECT 1 FROM locations l WHERE l.name = c.capital)

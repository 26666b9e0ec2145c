-- Coordinates have at most ten decimals, so cutting trailing zeros gives their shortest form.
WITH expected AS (
  SELECT name, 'https://weather.invalid/data/3.0/onecall?lat=' || regexp_replace(rtrim(format('{:.10f}', latitude), '0'), '\.$', '.0')
    || '&lon=' || regexp_replace(rtrim(format('{:.10f}', longitude), '0'), '\.$', '.0')
    || '&exclude=hourly,daily,minutely&appid={API_KEY}&units=metric&lang=pt_br' AS url
  FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
calls AS (
  SELECT *, strpos(url, 'appid=') AS k, split_part(substr(url, strpos(url, 'appid=') + 6), '&', 1) AS v FROM recorded_calls),
masked AS (
  SELECT *, CASE WHEN k = 0 THEN url ELSE substr(url, 1, k + 5) || '{API_KEY}' || substr(url, k + 6 + length(v)) END AS m FROM calls)
SELECT call_id, location_name,
  CASE WHEN location_name NOT IN (SELECT name FROM expected) THEN 'unknown place'
       WHEN EXISTS (SELECT 1 FROM expected e WHERE e.name = location_name AND e.url = m) THEN 'match' ELSE 'differs' END AS verdict,
  k > 0 AND v NOT IN ('', '{API_KEY}') AS key_exposed
FROM masked

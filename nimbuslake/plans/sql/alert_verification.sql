WITH alert AS (
  SELECT DISTINCT capital, a.sender_name AS sender_name, a.event AS event, a.start AS start, a."end" AS "end"
  FROM (SELECT capital, unnest(alerts) AS a FROM observations WHERE "current".dt IS NOT NULL) WHERE a IS NOT NULL),
reading AS (
  SELECT capital, "current".dt AS dt, CASE WHEN NOT isfinite("current".rain['1h']) AND NOT isinf("current".rain['1h']) THEN NULL ELSE "current".rain['1h'] END AS rain,
    CASE WHEN NOT isfinite("current".wind_gust) AND NOT isinf("current".wind_gust) THEN NULL ELSE "current".wind_gust END AS gust, CASE WHEN NOT isfinite("current".temp) AND NOT isinf("current".temp) THEN NULL ELSE "current".temp END AS temp
  FROM observations WHERE "current".dt IS NOT NULL)
SELECT alert.capital, sender_name, event, start, "end", count(DISTINCT dt) AS readings,
  max(rain) AS max_rain, max(gust) AS max_gust, min(temp) AS min_temp, max(temp) AS max_temp
FROM alert LEFT JOIN reading ON reading.capital = alert.capital AND dt >= start AND dt < "end"
GROUP BY alert.capital, sender_name, event, start, "end"

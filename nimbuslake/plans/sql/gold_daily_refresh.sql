WITH o AS (
  SELECT DISTINCT *, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day FROM observations o WHERE o."current".dt IS NOT NULL),
mains AS (
  SELECT capital, day, "current".weather[1].main AS main, count(*) AS n FROM o WHERE "current".weather[1].main IS NOT NULL GROUP BY ALL),
main AS (
  SELECT capital, day, main FROM mains QUALIFY row_number() OVER (PARTITION BY capital, day ORDER BY n DESC, main) = 1),
warned AS (
  SELECT capital, day, count(*) AS n FROM (
    SELECT DISTINCT capital, day, a.sender_name, a.event, a.start, a."end" FROM (SELECT capital, day, unnest(alerts) AS a FROM o) WHERE a IS NOT NULL)
  GROUP BY ALL)
SELECT o.capital, o.day, count(*) AS observations,
  avg(CASE WHEN (isfinite(o."current".temp) OR isinf(o."current".temp)) THEN o."current".temp END) AS avg_temp, any_value(main.main) AS main_condition,
  coalesce(any_value(warned.n), 0) AS alerts, max(o.landed_at) AS last_landed_at
FROM o LEFT JOIN main ON main.capital = o.capital AND main.day = o.day LEFT JOIN warned ON warned.capital = o.capital AND warned.day = o.day
GROUP BY o.capital, o.day

SELECT capital, day, hour, CAST(CASE grouping(capital, day, hour) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level, count(*) AS observations, avg(t) AS avg_temp FROM (SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour, CASE WHEN (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN NULL ELSE o."current".temp END AS t, o.* FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o) GROUP BY ROLLUP (capital, day, hour)

SELECT capital, day, count(*) AS observations, min(t) AS min_temp, max(t) AS max_temp, avg(t) AS avg_temp, count(*) FILTER (WHERE "current".rain['1h'] > 0) AS rainy_observations, max("current".rain['1h']) AS max_rain_1h, max(CASE WHEN (NOT isfinite("current".wind_gust) AND NOT isinf("current".wind_gust)) THEN NULL ELSE "current".wind_gust END) AS max_wind_gust FROM (SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour, CASE WHEN (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN NULL ELSE o."current".temp END AS t, o.* FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o) GROUP BY capital, day

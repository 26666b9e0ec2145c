SELECT coalesce(o."current".clouds, 0) AS clouds, CASE WHEN o."current".dew_point IS NULL OR (NOT isfinite(o."current".dew_point) AND NOT isinf(o."current".dew_point)) THEN 0.0 ELSE o."current".dew_point END AS dew_point, strftime(make_timestamp((o."current".dt - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS dt, CASE WHEN o."current".feels_like IS NULL OR (NOT isfinite(o."current".feels_like) AND NOT isinf(o."current".feels_like)) THEN 0.0 ELSE o."current".feels_like END AS feels_like, coalesce(o."current".humidity, 0) AS humidity, coalesce(o."current".pressure, 0) AS pressure, strftime(make_timestamp((o."current".sunrise - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS sunrise, strftime(make_timestamp((o."current".sunset - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS sunset, CASE WHEN o."current".temp IS NULL OR (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN 0.0 ELSE o."current".temp END AS temp, CASE WHEN o."current".uvi IS NULL OR (NOT isfinite(o."current".uvi) AND NOT isinf(o."current".uvi)) THEN 0.0 ELSE o."current".uvi END AS uvi, coalesce(o."current".visibility, 0) AS visibility, coalesce(o."current".wind_deg, 0) AS wind_deg, CASE WHEN o."current".wind_speed IS NULL OR (NOT isfinite(o."current".wind_speed) AND NOT isinf(o."current".wind_speed)) THEN 0.0 ELSE o."current".wind_speed END AS wind_speed, CASE WHEN o."current".wind_gust IS NULL OR (NOT isfinite(o."current".wind_gust) AND NOT isinf(o."current".wind_gust)) THEN 0.0 ELSE o."current".wind_gust END AS wind_gust, CASE WHEN o."current".rain['1h'] IS NULL OR (NOT isfinite(o."current".rain['1h']) AND NOT isinf(o."current".rain['1h'])) THEN 0.0 ELSE o."current".rain['1h'] END AS rain_1h, CASE WHEN o."current".snow['1h'] IS NULL OR (NOT isfinite(o."current".snow['1h']) AND NOT isinf(o."current".snow['1h'])) THEN 0.0 ELSE o."current".snow['1h'] END AS snow_1h, capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour FROM observations o WHERE o."current".dt IS NOT NULL

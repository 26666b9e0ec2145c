SELECT CAST(row_number() OVER (ORDER BY wind_gust DESC, capital, dt, wind_speed DESC NULLS LAST) AS INTEGER) AS rank, capital, dt, wind_gust, wind_speed
FROM (SELECT capital, o."current".dt AS dt, o."current".wind_gust AS wind_gust, o."current".wind_speed AS wind_speed FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o
      WHERE o."current".wind_gust IS NOT NULL AND NOT (NOT isfinite(o."current".wind_gust) AND NOT isinf(o."current".wind_gust)))
ORDER BY rank LIMIT 20

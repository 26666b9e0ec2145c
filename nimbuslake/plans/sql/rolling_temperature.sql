SELECT capital, dt, temp, avg(temp) OVER (PARTITION BY capital ORDER BY dt RANGE BETWEEN 10800 PRECEDING AND CURRENT ROW) AS avg_temp_3h FROM (SELECT capital, o."current".dt AS dt, o."current".temp AS temp FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o WHERE o."current".temp IS NOT NULL AND NOT (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)))

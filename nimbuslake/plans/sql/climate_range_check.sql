SELECT capital, dt, "check" FROM (
  SELECT capital, o."current".dt AS dt, 'temp_missing' AS "check" FROM observations o WHERE o."current".dt IS NOT NULL AND (o."current".temp IS NULL OR (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)))
  UNION ALL SELECT capital, o."current".dt, 'temp_range' FROM observations o WHERE o."current".dt IS NOT NULL AND NOT (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) AND (o."current".temp < -40 OR o."current".temp > 60)
  UNION ALL SELECT capital, o."current".dt, 'humidity_missing' FROM observations o WHERE o."current".dt IS NOT NULL AND o."current".humidity IS NULL
  UNION ALL SELECT capital, o."current".dt, 'humidity_range' FROM observations o WHERE o."current".dt IS NOT NULL AND (o."current".humidity < 0 OR o."current".humidity > 100)
  UNION ALL SELECT capital, o."current".dt, 'pressure_range' FROM observations o WHERE o."current".dt IS NOT NULL AND (o."current".pressure < 870 OR o."current".pressure > 1090)
  UNION ALL SELECT capital, o."current".dt, 'wind_negative' FROM observations o WHERE o."current".dt IS NOT NULL AND o."current".wind_speed < 0
  UNION ALL SELECT capital, o."current".dt, 'uvi_negative' FROM observations o WHERE o."current".dt IS NOT NULL AND o."current".uvi < 0
  UNION ALL SELECT capital, o."current".dt, 'clouds_range' FROM observations o WHERE o."current".dt IS NOT NULL AND (o."current".clouds < 0 OR o."current".clouds > 100)
)

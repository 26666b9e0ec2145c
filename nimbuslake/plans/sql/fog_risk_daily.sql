SELECT capital, day, count(*) AS observations, count(*) FILTER (WHERE "current".temp IS NOT NULL AND NOT (NOT isfinite("current".temp) AND NOT isinf("current".temp))
  AND "current".dew_point IS NOT NULL AND NOT (NOT isfinite("current".dew_point) AND NOT isinf("current".dew_point)) AND "current".temp - "current".dew_point <= 2.5
  AND "current".humidity >= 90) AS fog_risk_observations FROM (SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour, CASE WHEN (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN NULL ELSE o."current".temp END AS t, o.* FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o) GROUP BY capital, day

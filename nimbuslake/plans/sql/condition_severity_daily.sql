SELECT capital, day, count(*) AS observations, max(c.severity) AS max_severity, count(*) FILTER (WHERE c.code IS NULL) AS unknown_conditions
FROM (SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour, CASE WHEN (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN NULL ELSE o."current".temp END AS t, o.* FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o) h LEFT JOIN condition_codes c ON c.code = h."current".weather[1].id GROUP BY capital, day

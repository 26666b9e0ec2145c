SELECT day, CAST(rank AS INTEGER) AS rank, capital, max_temp FROM (
  SELECT day, capital, max_temp, row_number() OVER (PARTITION BY day ORDER BY max_temp DESC, capital) AS rank
  FROM (SELECT day, capital, max(t) AS max_temp FROM (SELECT capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour, CASE WHEN (NOT isfinite(o."current".temp) AND NOT isinf(o."current".temp)) THEN NULL ELSE o."current".temp END AS t, o.* FROM (SELECT DISTINCT * FROM observations o WHERE o."current".dt IS NOT NULL) o) GROUP BY day, capital) WHERE max_temp IS NOT NULL
) WHERE rank <= 5

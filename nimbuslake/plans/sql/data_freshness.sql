SELECT capital, max(CASE WHEN o."current".dt <= 1774926000 THEN o."current".dt END) AS latest_dt, 1774926000 - max(CASE WHEN o."current".dt <= 1774926000 THEN o."current".dt END) AS lag_seconds, count(*) AS rows FROM observations o GROUP BY capital

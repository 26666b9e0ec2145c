SELECT capital, "date", count(*) AS rows FROM observations o WHERE o."current".dt IS NULL GROUP BY capital, "date"

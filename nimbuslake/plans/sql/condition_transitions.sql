SELECT prev AS from_main, main AS to_main, count(*) AS transitions FROM (
  SELECT main, lag(main) OVER (PARTITION BY capital ORDER BY dt) AS prev FROM (
    SELECT capital, o."current".dt AS dt, min(o."current".weather[1].main) AS main FROM observations o
    WHERE o."current".dt IS NOT NULL AND o."current".weather[1].main IS NOT NULL GROUP BY capital, o."current".dt)
) WHERE prev IS NOT NULL AND prev <> main GROUP BY ALL

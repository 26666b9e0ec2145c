SELECT tag, count(*) AS alert_rows, count(DISTINCT capital) AS capitals FROM (
  SELECT capital, unnest(list_distinct(list_filter(a.tags, lambda t: t IS NOT NULL))) AS tag FROM (SELECT capital, o."current".dt AS dt, unnest(o.alerts) AS a FROM observations o)) GROUP BY tag

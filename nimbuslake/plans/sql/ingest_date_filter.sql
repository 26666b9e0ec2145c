SELECT capital, "date", landed_at, lat, lon, timezone, timezone_offset, o."current".clouds AS clouds, o."current".dew_point AS dew_point, o."current".dt AS dt, o."current".feels_like AS feels_like, o."current".humidity AS humidity, o."current".pressure AS pressure, o."current".sunrise AS sunrise, o."current".sunset AS sunset, o."current".temp AS temp, o."current".uvi AS uvi, o."current".visibility AS visibility, o."current".wind_deg AS wind_deg, o."current".wind_speed AS wind_speed, o."current".wind_gust AS wind_gust, o."current".rain AS rain, o."current".snow AS snow, list_transform(o."current".weather, lambda w: w.id) AS weather_id, list_transform(o."current".weather, lambda w: w.main) AS weather_main, list_transform(o."current".weather, lambda w: w.description) AS weather_description, list_transform(o."current".weather, lambda w: w.icon) AS weather_icon, list_transform(o.alerts, lambda a: a.sender_name) AS alert_sender_name, list_transform(o.alerts, lambda a: a.event) AS alert_event, list_transform(o.alerts, lambda a: a.start) AS alert_start, list_transform(o.alerts, lambda a: a."end") AS alert_end, list_transform(o.alerts, lambda a: a.description) AS alert_description, flatten(list_transform(o.alerts, lambda a: coalesce(a.tags, []::VARCHAR[]))) AS alert_tags FROM observations o WHERE "date" BETWEEN DATE '2026-03-10' AND DATE '2026-03-12'

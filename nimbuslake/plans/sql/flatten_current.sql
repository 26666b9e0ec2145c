SELECT capital, o."current".clouds AS clouds, o."current".dew_point AS dew_point, o."current".dt AS dt, o."current".feels_like AS feels_like, o."current".humidity AS humidity, o."current".pressure AS pressure, o."current".sunrise AS sunrise, o."current".sunset AS sunset, o."current".temp AS temp, o."current".uvi AS uvi, o."current".visibility AS visibility, o."current".wind_deg AS wind_deg, o."current".wind_speed AS wind_speed, o."current".wind_gust AS wind_gust, o."current".rain AS rain, o."current".snow AS snow FROM observations o

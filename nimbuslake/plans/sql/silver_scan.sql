SELECT strftime(make_timestamp((o."current".dt - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS dt, o."current".weather[1].id AS id, o."current".weather[1].main AS main, o."current".weather[1].description AS description, o."current".weather[1].icon AS icon, capital, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour FROM observations o WHERE o."current".dt IS NOT NULL

SELECT capital, o."current".dt AS dt, CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS day, CAST(hour(make_timestamp((o."current".dt - 10800) * 1000000)) AS INTEGER) AS hour FROM observations o

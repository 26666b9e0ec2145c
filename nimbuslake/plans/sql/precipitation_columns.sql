SELECT capital, o."current".dt AS dt, o."current".rain['1h'] AS rain_1h, o."current".snow['1h'] AS snow_1h FROM observations o

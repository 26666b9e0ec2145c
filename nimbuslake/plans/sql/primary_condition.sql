SELECT capital, o."current".dt AS dt, o."current".weather[1].id AS id, o."current".weather[1].main AS main, o."current".weather[1].description AS description, o."current".weather[1].icon AS icon FROM observations o

SELECT capital, strftime(make_timestamp((o."current".dt - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS dt, strftime(make_timestamp((o."current".sunrise - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS sunrise, strftime(make_timestamp((o."current".sunset - 10800) * 1000000), '%Y-%m-%d %H:%M:%S') AS sunset FROM observations o

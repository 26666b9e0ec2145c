SELECT capital, o."current".dt AS dt, landed_at, epoch_us(landed_at) // 1000000 - o."current".dt AS lag_seconds, "date" <> CAST(make_timestamp((o."current".dt - 10800) * 1000000) AS DATE) AS date_mismatch FROM observations o WHERE o."current".dt IS NOT NULL AND epoch_us(landed_at) // 1000000 - o."current".dt > 3600

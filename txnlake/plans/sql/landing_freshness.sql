SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date,
       count(*) AS row_count,
       count(*) FILTER (WHERE txn_ts IS NOT NULL AND epoch_us(landed_at) - epoch_us(txn_ts) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE txn_ts > landed_at) AS future_rows,
       max(CAST(trunc((epoch_us(landed_at) - epoch_us(txn_ts)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM txn_landing GROUP BY ALL

WITH
-- include: txn_checked
, valid AS (
    SELECT *,
           date_trunc('month', timezone('UTC', landed_at)) > date_trunc('month', timezone('UTC', txn_ts)) AS late
    FROM txn_checked WHERE NOT _rejected
)
SELECT CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month,
       count(*) AS row_count,
       count(*) FILTER (WHERE late) AS late_rows,
       coalesce(sum(amount) FILTER (WHERE late), 0) AS late_amount,
       max(CAST(floor((epoch_us(landed_at) - epoch_us(txn_ts)) / 86400000000.0) AS BIGINT)) AS max_lag_days
FROM valid GROUP BY ALL

WITH
-- include: fact
, daily AS (
    SELECT account_id, CAST(timezone('UTC', txn_ts) AS DATE) AS day, count(*) AS day_rows,
           coalesce(sum(CASE WHEN txn_type = 'CREDITO' THEN amount ELSE -amount END), 0) AS day_net
    FROM fact GROUP BY ALL
)
SELECT account_id, day, day_rows, day_net,
       sum(day_net) OVER (PARTITION BY account_id ORDER BY day NULLS FIRST ROWS UNBOUNDED PRECEDING) AS closing_balance
FROM daily

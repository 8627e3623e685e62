WITH
-- include: fact
, flags AS (SELECT txn_id, bool_or(is_fraud) AS confirmed FROM fraud_reports GROUP BY txn_id),
grouped AS (
    SELECT CAST(date_trunc('month', timezone('UTC', f.txn_ts)) AS DATE) AS month, f.segment,
           count(DISTINCT f.txn_id) AS transactions,
           count(DISTINCT f.txn_id) FILTER (WHERE r.txn_id IS NOT NULL) AS reported,
           count(DISTINCT f.txn_id) FILTER (WHERE r.confirmed) AS confirmed
    FROM fact f LEFT JOIN flags r ON r.txn_id = f.txn_id
    GROUP BY ALL
)
SELECT *, CAST(confirmed AS DOUBLE) / nullif(transactions, 0) AS confirmed_rate FROM grouped

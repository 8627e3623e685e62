WITH
-- include: fact
SELECT account_id, txn_id, txn_ts, txn_type, amount,
       sum(coalesce(CASE WHEN txn_type = 'CREDITO' THEN amount ELSE -amount END, 0)) OVER (
           PARTITION BY account_id
           ORDER BY txn_ts NULLS FIRST, txn_id NULLS FIRST, amount NULLS FIRST, txn_type NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM fact

WITH
-- include: fact
, ordered AS (
    SELECT txn_id, customer_id, txn_ts,
           lag(txn_ts) OVER (PARTITION BY customer_id ORDER BY txn_ts NULLS FIRST, txn_id NULLS FIRST) AS prev_txn_ts,
           row_number() OVER (PARTITION BY customer_id ORDER BY txn_ts NULLS FIRST, txn_id NULLS FIRST) AS rn
    FROM fact WHERE customer_id IS NOT NULL
)
SELECT txn_id, customer_id, txn_ts, prev_txn_ts,
       round((epoch(date_trunc('second', txn_ts)) - epoch(date_trunc('second', prev_txn_ts))) / 60.0, 2) AS gap_minutes
FROM ordered WHERE rn > 1

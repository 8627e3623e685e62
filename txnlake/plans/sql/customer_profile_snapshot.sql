WITH
-- include: fact
, feats AS (
    SELECT customer_id, count(txn_id) AS txn_count, sum(amount) AS total_amount, max(txn_ts) AS last_txn_ts
    FROM fact GROUP BY customer_id
),
totals AS (
    SELECT c.segment, f.customer_id, sum(f.amount) AS total_amount
    FROM fact f JOIN customer_history c ON c.customer_id = f.customer_id AND c._valid_to IS NULL
    GROUP BY ALL
),
ranks AS (
    SELECT customer_id, dense_rank() OVER (PARTITION BY segment ORDER BY total_amount DESC NULLS LAST) AS segment_rank
    FROM totals
),
accts AS (
    SELECT customer_id, count(*) AS accounts FROM account_history
    WHERE _valid_to IS NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT c.customer_id, c.customer_name, c.segment,
       coalesce(f.txn_count, 0) AS txn_count, f.total_amount, f.last_txn_ts, r.segment_rank,
       CAST(DATE '2025-01-01' - CAST(timezone('UTC', f.last_txn_ts) AS DATE) AS INTEGER) AS idle_days,
       coalesce(a.accounts, 0) AS accounts
FROM customer_history c
LEFT JOIN feats f ON f.customer_id = c.customer_id
LEFT JOIN ranks r ON r.customer_id = c.customer_id
LEFT JOIN accts a ON a.customer_id = c.customer_id
WHERE c._valid_to IS NULL

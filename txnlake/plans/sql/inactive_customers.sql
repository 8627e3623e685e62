WITH
-- include: fact
, last AS (SELECT customer_id, max(txn_ts) AS last_txn_ts FROM fact GROUP BY customer_id),
joined AS (
    SELECT c.customer_id, c.customer_name, l.last_txn_ts,
           CAST(DATE '2025-01-01' - CAST(timezone('UTC', l.last_txn_ts) AS DATE) AS INTEGER) AS idle_days
    FROM customer_history c LEFT JOIN last l ON l.customer_id = c.customer_id
    WHERE c._valid_to IS NULL
)
SELECT * FROM joined WHERE idle_days > 90 OR last_txn_ts IS NULL

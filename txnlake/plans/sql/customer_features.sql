WITH
-- include: fact
SELECT customer_id,
       count(txn_id) AS txn_count,
       sum(amount) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       max(amount) AS max_amount,
       max(txn_ts) AS last_txn_ts,
       count(*) FILTER (WHERE amount > 10000) AS high_value_count,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS _processed_at
FROM fact GROUP BY customer_id

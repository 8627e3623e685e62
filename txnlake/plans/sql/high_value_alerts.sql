WITH
-- include: fact
SELECT txn_id, customer_id, account_id, txn_ts, amount, txn_type, channel, customer_name, segment,
       CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month
FROM fact WHERE amount > 50000

WITH
-- include: fact
, net AS (
    SELECT account_id, count(*) AS txn_rows,
           sum(coalesce(CASE WHEN txn_type = 'CREDITO' THEN amount ELSE -amount END, 0)) AS net
    FROM fact GROUP BY account_id
)
SELECT a.account_id, a.customer_id, a.balance AS reported_balance,
       coalesce(n.txn_rows, 0) AS txn_rows, coalesce(n.net, 0) AS txn_net,
       a.balance - coalesce(n.net, 0) AS difference
FROM account_history a LEFT JOIN net n ON n.account_id = a.account_id
WHERE a._valid_to IS NULL

WITH
-- include: txn_checked
,
-- include: customer_history
,
-- include: account_history
SELECT t.txn_id, t.customer_id, t.account_id, t.txn_ts, t.amount, t.txn_type, t.channel,
       c.customer_name, c.segment, a.account_type, a.balance
FROM txn_checked t
LEFT JOIN customer_history c ON c.customer_id = t.customer_id
     AND c._valid_from <= t.txn_ts AND (c._valid_to IS NULL OR t.txn_ts < c._valid_to)
LEFT JOIN account_history a ON a.account_id = t.account_id
     AND a._valid_from <= t.txn_ts AND (a._valid_to IS NULL OR t.txn_ts < a._valid_to)
WHERE NOT t._rejected

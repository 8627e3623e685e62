-- include: txn_checked
,
-- include: customer_history
,
-- include: account_history
,
-- Valid transactions with their customer's and account's current attributes.
fact AS (
    SELECT t.txn_id, t.customer_id, t.account_id, t.txn_ts, t.amount, t.txn_type, t.channel,
           c.customer_name, c.segment, a.account_type, a.balance, t.file_name, t.landed_at
    FROM txn_checked t
    LEFT JOIN customer_history c ON c.customer_id = t.customer_id AND c._valid_to IS NULL
    LEFT JOIN account_history a ON a.account_id = t.account_id AND a._valid_to IS NULL
    WHERE NOT t._rejected
)

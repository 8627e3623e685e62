WITH
-- include: txn_checked
SELECT * FROM txn_checked

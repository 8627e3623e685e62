WITH
-- include: account_checked
SELECT * FROM account_checked

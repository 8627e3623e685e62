WITH
-- include: account_history
SELECT *, _valid_to IS NULL AS _is_current FROM account_history

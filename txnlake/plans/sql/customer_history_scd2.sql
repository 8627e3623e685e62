WITH
-- include: customer_history
SELECT *, _valid_to IS NULL AS _is_current FROM customer_history

WITH
-- include: customer_checked
SELECT * FROM customer_checked

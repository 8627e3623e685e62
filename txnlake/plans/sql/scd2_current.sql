WITH
-- include: customer_history
SELECT customer_id, customer_name, tax_id, segment, email, city, _valid_from
FROM customer_history WHERE _valid_to IS NULL

WITH
-- include: customer_history
SELECT customer_id, customer_name, tax_id, segment, email, city, _valid_from, _valid_to
FROM customer_history
WHERE _valid_from <= TIMESTAMPTZ '2024-01-01 02:00:00+00'
  AND (_valid_to IS NULL OR TIMESTAMPTZ '2024-01-01 02:00:00+00' < _valid_to)

WITH
-- include: customer_history
, pairs AS (
    SELECT customer_id, _valid_from,
           customer_name, lag(customer_name) OVER w AS p_customer_name,
           tax_id, lag(tax_id) OVER w AS p_tax_id,
           segment, lag(segment) OVER w AS p_segment,
           email, lag(email) OVER w AS p_email,
           city, lag(city) OVER w AS p_city,
           row_number() OVER w AS rn
    FROM customer_history
    WINDOW w AS (PARTITION BY customer_id ORDER BY _valid_from)
)
SELECT customer_id, 'customer_name' AS column_name, p_customer_name AS old_value, customer_name AS new_value, _valid_from AS changed_at
FROM pairs WHERE rn > 1 AND customer_name IS DISTINCT FROM p_customer_name
UNION ALL
SELECT customer_id, 'tax_id', p_tax_id, tax_id, _valid_from FROM pairs WHERE rn > 1 AND tax_id IS DISTINCT FROM p_tax_id
UNION ALL
SELECT customer_id, 'segment', p_segment, segment, _valid_from FROM pairs WHERE rn > 1 AND segment IS DISTINCT FROM p_segment
UNION ALL
SELECT customer_id, 'email', p_email, email, _valid_from FROM pairs WHERE rn > 1 AND email IS DISTINCT FROM p_email
UNION ALL
SELECT customer_id, 'city', p_city, city, _valid_from FROM pairs WHERE rn > 1 AND city IS DISTINCT FROM p_city

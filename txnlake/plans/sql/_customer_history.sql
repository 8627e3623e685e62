-- include: customer_checked
,
-- Valid rows, exact repeats once, keys with differing rows in an extract left out of it.
cust_clean AS (
    SELECT * EXCLUDE (_variants) FROM (
        SELECT *, count(*) OVER (PARTITION BY batch_id, customer_id) AS _variants
        FROM (SELECT DISTINCT * EXCLUDE (_rejected, _rejection_reasons) FROM customer_checked WHERE NOT _rejected)
    )
    WHERE _variants = 1 AND customer_id IS NOT NULL
),
cust_marked AS (
    SELECT *,
        lag(extracted_at) OVER w IS NULL
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
        OR tax_id IS DISTINCT FROM lag(tax_id) OVER w
        OR segment IS DISTINCT FROM lag(segment) OVER w
        OR email IS DISTINCT FROM lag(email) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w AS _opens
    FROM cust_clean
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
customer_history AS (
    SELECT customer_id, customer_name, tax_id, segment, email, city,
           extracted_at AS _valid_from,
           lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS _valid_to
    FROM cust_marked WHERE _opens
)

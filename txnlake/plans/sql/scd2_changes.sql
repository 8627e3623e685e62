WITH
-- include: customer_history
, t AS (SELECT min(extracted_at) AS at FROM customer_extracts WHERE batch_id = 'cust-2024-07'),
before_marked AS (
    SELECT c.*,
        lag(extracted_at) OVER w IS NULL
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER w
        OR tax_id IS DISTINCT FROM lag(tax_id) OVER w
        OR segment IS DISTINCT FROM lag(segment) OVER w
        OR email IS DISTINCT FROM lag(email) OVER w
        OR city IS DISTINCT FROM lag(city) OVER w AS _opens
    FROM cust_clean c, t WHERE c.extracted_at < t.at
    WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
current_before AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
        FROM before_marked WHERE _opens)
    WHERE rn = 1
),
batch AS (SELECT * FROM cust_clean WHERE batch_id = 'cust-2024-07')
SELECT b.customer_id, b.customer_name, b.tax_id, b.segment, b.email, b.city, b.batch_id, b.extracted_at
FROM batch b JOIN current_before h ON h.customer_id = b.customer_id
WHERE b.customer_name IS DISTINCT FROM h.customer_name OR b.tax_id IS DISTINCT FROM h.tax_id
   OR b.segment IS DISTINCT FROM h.segment OR b.email IS DISTINCT FROM h.email OR b.city IS DISTINCT FROM h.city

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
history_before AS (
    SELECT customer_id, customer_name, tax_id, segment, email, city, extracted_at AS _valid_from,
           lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS _valid_to
    FROM before_marked WHERE _opens
),
batch AS (SELECT * FROM cust_clean WHERE batch_id = 'cust-2024-07'),
-- plain comparison: a change only between two non-NULL values
changed AS (
    SELECT h.customer_id FROM history_before h JOIN batch b ON b.customer_id = h.customer_id
    WHERE h._valid_to IS NULL AND (
        (h.customer_name <> b.customer_name) OR (h.tax_id <> b.tax_id) OR (h.segment <> b.segment)
        OR (h.email <> b.email) OR (h.city <> b.city))
)
SELECT h.customer_id, h.customer_name, h.tax_id, h.segment, h.email, h.city, h._valid_from,
       CASE WHEN h._valid_to IS NULL AND c.customer_id IS NOT NULL THEN t.at ELSE h._valid_to END AS _valid_to,
       h._valid_to IS NULL AND c.customer_id IS NULL AS _is_current
FROM history_before h CROSS JOIN t LEFT JOIN changed c ON c.customer_id = h.customer_id
UNION ALL
SELECT b.customer_id, b.customer_name, b.tax_id, b.segment, b.email, b.city, t.at, CAST(NULL AS TIMESTAMPTZ), true
FROM batch b CROSS JOIN t
WHERE b.customer_id IN (SELECT customer_id FROM changed)
   OR b.customer_id NOT IN (SELECT customer_id FROM history_before)

WITH
-- include: customer_checked
,
extracts AS (SELECT batch_id, min(extracted_at) AS taken_at FROM customer_checked GROUP BY batch_id),
late AS (SELECT batch_id FROM extracts ORDER BY taken_at DESC LIMIT 1 OFFSET 1),
clean AS (
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (_rejected, _rejection_reasons) FROM customer_checked WHERE NOT _rejected)
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY batch_id, customer_id) = 1
),
-- The history with and without the late extract.
states AS (
    SELECT 'after' AS state, * FROM clean
    UNION ALL
    SELECT 'before', * FROM clean WHERE batch_id NOT IN (SELECT batch_id FROM late)
),
opened AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY state, customer_id ORDER BY extracted_at)
    QUALIFY lag(extracted_at) OVER w IS NULL
        OR (customer_name, tax_id, segment, email, city) IS DISTINCT FROM
           (lag(customer_name) OVER w, lag(tax_id) OVER w, lag(segment) OVER w, lag(email) OVER w, lag(city) OVER w)
),
versions AS (
    SELECT state, customer_id, customer_name, tax_id, segment, email, city, extracted_at AS _valid_from,
           lead(extracted_at) OVER (PARTITION BY state, customer_id ORDER BY extracted_at) AS _valid_to
    FROM opened
),
b AS (SELECT * EXCLUDE (state), _valid_to IS NULL AS _is_current FROM versions WHERE state = 'before'),
a AS (SELECT * EXCLUDE (state), _valid_to IS NULL AS _is_current FROM versions WHERE state = 'after')
SELECT a.*, CASE WHEN b.customer_id IS NULL THEN 'added' ELSE 'changed' END AS change
FROM a LEFT JOIN b ON b.customer_id = a.customer_id AND b._valid_from = a._valid_from
WHERE b.customer_id IS NULL OR (a.customer_name, a.tax_id, a.segment, a.email, a.city, a._valid_to)
      IS DISTINCT FROM (b.customer_name, b.tax_id, b.segment, b.email, b.city, b._valid_to)
UNION ALL
SELECT b.*, 'removed' FROM b ANTI JOIN a ON b.customer_id = a.customer_id AND b._valid_from = a._valid_from

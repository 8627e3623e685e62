WITH
-- include: customer_history
, batches AS (
    SELECT batch_id, n, count(*) OVER () AS last FROM (
        SELECT batch_id, row_number() OVER (ORDER BY min(extracted_at), batch_id) AS n
        FROM customer_extracts GROUP BY batch_id)
),
seen AS (SELECT c.*, b.n FROM cust_clean c JOIN batches b ON b.batch_id = c.batch_id),
candidates AS (
    SELECT DISTINCT n, customer_id FROM seen WHERE n > 1
    UNION
    SELECT DISTINCT s.n + 1, s.customer_id FROM seen s, (SELECT max(n) AS mx FROM batches) m WHERE s.n < m.mx
),
first_seen AS (SELECT customer_id, min(n) AS first_n FROM seen GROUP BY customer_id)
SELECT b.batch_id, k.customer_id,
       CASE
           WHEN cur.customer_id IS NULL THEN 'missing'
           WHEN fs.first_n = k.n THEN 'new'
           WHEN prv.customer_id IS NULL THEN 'returned'
           WHEN cur.customer_name IS DISTINCT FROM prv.customer_name OR cur.tax_id IS DISTINCT FROM prv.tax_id
             OR cur.segment IS DISTINCT FROM prv.segment OR cur.email IS DISTINCT FROM prv.email
             OR cur.city IS DISTINCT FROM prv.city THEN 'changed'
           ELSE 'unchanged'
       END AS status
FROM candidates k
JOIN batches b ON b.n = k.n
JOIN first_seen fs ON fs.customer_id = k.customer_id
LEFT JOIN seen cur ON cur.customer_id = k.customer_id AND cur.n = k.n
LEFT JOIN seen prv ON prv.customer_id = k.customer_id AND prv.n = k.n - 1

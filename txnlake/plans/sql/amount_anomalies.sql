WITH
-- include: fact
, stats AS (
    SELECT customer_id, sum(amount) AS total, count(amount) AS n FROM fact
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT f.txn_id, f.customer_id, f.txn_ts, f.amount,
       CAST(s.total AS DOUBLE) / s.n AS customer_avg,
       CASE WHEN s.total = 0 THEN NULL
            ELSE CAST(round(CAST(f.amount AS DECIMAL(38, 10)) * s.n / s.total, 2) AS DOUBLE) END AS ratio
FROM fact f JOIN stats s ON s.customer_id = f.customer_id
WHERE f.amount * s.n > 3 * s.total
ORDER BY ratio DESC NULLS LAST

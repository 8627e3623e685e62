WITH
-- include: fact
, totals AS (
    SELECT c.segment, f.customer_id, c.customer_name, sum(f.amount) AS total_amount
    FROM fact f JOIN customer_history c ON c.customer_id = f.customer_id AND c._valid_to IS NULL
    GROUP BY ALL
)
SELECT segment, customer_id, customer_name, total_amount,
       dense_rank() OVER (PARTITION BY segment ORDER BY total_amount DESC NULLS LAST) AS segment_rank
FROM totals

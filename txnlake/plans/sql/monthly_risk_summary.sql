WITH
-- include: fact
SELECT CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month, segment,
       count(DISTINCT txn_id) AS txn_count,
       count(DISTINCT customer_id) AS active_customers,
       sum(amount) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(amount) AS avg_amount,
       count(*) FILTER (WHERE amount > 50000) AS alert_count
FROM fact GROUP BY ALL
ORDER BY month DESC, total_amount DESC

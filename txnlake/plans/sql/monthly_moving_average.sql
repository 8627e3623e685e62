WITH
-- include: fact
, monthly AS (
    SELECT customer_id, CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month, sum(amount) AS month_total
    FROM fact GROUP BY ALL
)
SELECT customer_id, month, month_total,
       CAST(sum(month_total) OVER w AS DOUBLE) / count(month_total) OVER w AS moving_avg
FROM monthly
WINDOW w AS (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)

WITH
-- include: fact
, rolled AS (
    SELECT CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE) AS month, segment, channel,
           count(*) AS txn_rows, sum(amount) AS total_amount,
           grouping(CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE), segment, channel) AS gid
    FROM fact
    GROUP BY ROLLUP (CAST(date_trunc('month', timezone('UTC', txn_ts)) AS DATE), segment, channel)
)
SELECT CASE gid WHEN 0 THEN 'month_segment_channel' WHEN 1 THEN 'month_segment' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, segment, channel, txn_rows, total_amount
FROM rolled

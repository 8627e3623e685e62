WITH contents AS (
    SELECT txn_id, count(*) AS versions FROM (
        SELECT DISTINCT txn_id, customer_id, account_id, txn_ts, amount, txn_type, channel, description
        FROM txn_landing WHERE txn_id IS NOT NULL)
    GROUP BY txn_id
),
agg AS (
    SELECT txn_id, count(*) AS row_count, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
           coalesce(list_sort(list(DISTINCT amount) FILTER (WHERE amount IS NOT NULL)), []::DECIMAL(18,2)[]) AS amounts
    FROM txn_landing WHERE txn_id IS NOT NULL GROUP BY txn_id
)
SELECT a.txn_id, c.versions, a.row_count, a.first_landed_at, a.last_landed_at, a.amounts
FROM agg a JOIN contents c ON c.txn_id = a.txn_id
WHERE c.versions >= 2

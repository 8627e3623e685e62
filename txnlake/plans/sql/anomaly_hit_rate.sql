WITH
-- include: fact
, stats AS (
    SELECT customer_id, sum(amount) AS total, count(amount) AS n FROM fact
    WHERE customer_id IS NOT NULL GROUP BY customer_id
),
flagged AS (
    SELECT DISTINCT f.txn_id FROM fact f JOIN stats s ON s.customer_id = f.customer_id
    WHERE f.amount * s.n > 3 * s.total
),
ids AS (SELECT DISTINCT txn_id FROM fact WHERE txn_id IS NOT NULL),
confirmed AS (SELECT DISTINCT txn_id FROM fraud_reports WHERE is_fraud),
tagged AS (
    SELECT i.txn_id, fl.txn_id IS NOT NULL AS flagged, c.txn_id IS NOT NULL AS confirmed
    FROM ids i LEFT JOIN flagged fl ON fl.txn_id = i.txn_id LEFT JOIN confirmed c ON c.txn_id = i.txn_id
),
both_ AS (SELECT unnest([true, false]) AS flagged)
SELECT b.flagged, count(t.txn_id) AS transactions, count(t.txn_id) FILTER (WHERE t.confirmed) AS confirmed,
       CAST(count(t.txn_id) FILTER (WHERE t.confirmed) AS DOUBLE) / nullif(count(t.txn_id), 0) AS hit_rate
FROM both_ b LEFT JOIN tagged t ON t.flagged = b.flagged
GROUP BY b.flagged

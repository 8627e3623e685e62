WITH
-- include: txn_checked
, broken AS (
    SELECT landed_at, amount, unnest(_rejection_reasons) AS rule_name FROM txn_checked WHERE _rejected
)
SELECT CAST(date_trunc('month', timezone('UTC', b.landed_at)) AS DATE) AS landed_month,
       b.rule_name, q.severity, count(*) AS row_count, sum(b.amount) AS amount
FROM broken b LEFT JOIN quality_rules q ON q.rule_name = b.rule_name
GROUP BY ALL

WITH
-- include: txn_checked
,
-- include: customer_checked
,
-- include: account_checked
, undetermined AS (
    SELECT 'txn_landing' AS table_name, count(*) AS n FROM (
        SELECT e._rid FROM txn_eval e JOIN txn_rules r ON r.rule_name = e.rule_name
        GROUP BY e._rid HAVING bool_and(e.hit IS NULL))
    UNION ALL
    SELECT 'customer_extracts', count(*) FROM (
        SELECT e._rid FROM cust_eval e JOIN cust_rules r ON r.rule_name = e.rule_name
        GROUP BY e._rid HAVING bool_and(e.hit IS NULL))
    UNION ALL
    SELECT 'account_extracts', count(*) FROM (
        SELECT e._rid FROM acct_eval e JOIN acct_rules r ON r.rule_name = e.rule_name
        GROUP BY e._rid HAVING bool_and(e.hit IS NULL))
),
counts AS (
    SELECT 'txn_landing' AS table_name, count(*) FILTER (WHERE NOT _rejected) AS accepted,
           count(*) FILTER (WHERE _rejected) AS quarantined FROM txn_checked
    UNION ALL
    SELECT 'customer_extracts', count(*) FILTER (WHERE NOT _rejected), count(*) FILTER (WHERE _rejected)
    FROM customer_checked
    UNION ALL
    SELECT 'account_extracts', count(*) FILTER (WHERE NOT _rejected), count(*) FILTER (WHERE _rejected)
    FROM account_checked
)
SELECT c.table_name, c.accepted, c.quarantined, u.n AS undetermined
FROM counts c JOIN undetermined u ON u.table_name = c.table_name

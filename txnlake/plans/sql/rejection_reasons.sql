WITH all_rules AS (
    SELECT rule_name, rule_order FROM quality_rules WHERE target_table = 'txn_landing'
),
rows_ AS (SELECT row_number() OVER () AS _rid, * FROM txn_landing),
evals AS (
    SELECT _rid, unnest([
        {'rule_name': 'txn_missing_id', 'hit': txn_id IS NULL},
        {'rule_name': 'txn_missing_amount', 'hit': amount IS NULL},
        {'rule_name': 'txn_non_positive_amount', 'hit': amount <= 0},
        {'rule_name': 'txn_missing_time', 'hit': txn_ts IS NULL},
        {'rule_name': 'txn_unknown_type', 'hit': upper(trim(txn_type)) NOT IN ('CREDITO', 'DEBITO')},
        {'rule_name': 'txn_time_after_landing', 'hit': txn_ts > landed_at},
        {'rule_name': 'txn_missing_customer', 'hit': customer_id IS NULL},
        {'rule_name': 'txn_unknown_channel', 'hit': channel IS NULL}
    ], recursive := true)
    FROM rows_
),
reasons AS (
    SELECT e._rid, list(e.rule_name ORDER BY r.rule_order) FILTER (WHERE e.hit) AS reasons
    FROM evals e JOIN all_rules r ON r.rule_name = e.rule_name GROUP BY e._rid
)
SELECT t.* EXCLUDE (_rid), coalesce(x.reasons, []::VARCHAR[]) AS _rejection_reasons
FROM rows_ t LEFT JOIN reasons x ON x._rid = t._rid

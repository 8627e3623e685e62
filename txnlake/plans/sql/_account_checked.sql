-- Every account extract row with the active rules it breaks, in rule order.
acct_rules AS (
    SELECT rule_name, rule_order FROM quality_rules WHERE target_table = 'account_extracts' AND active
),
acct_rows AS (SELECT row_number() OVER () AS _rid, * FROM account_extracts),
acct_eval AS (
    SELECT _rid, unnest([
        {'rule_name': 'acct_missing_owner', 'hit': customer_id IS NULL},
        {'rule_name': 'acct_negative_balance', 'hit': balance < 0},
        {'rule_name': 'acct_unknown_status', 'hit': status NOT IN ('ATIVA', 'BLOQUEADA', 'ENCERRADA')}
    ], recursive := true)
    FROM acct_rows
),
acct_reasons AS (
    SELECT e._rid, list(e.rule_name ORDER BY r.rule_order) FILTER (WHERE e.hit) AS reasons
    FROM acct_eval e JOIN acct_rules r ON r.rule_name = e.rule_name
    GROUP BY e._rid
),
account_checked AS (
    SELECT t.* EXCLUDE (_rid),
           coalesce(len(x.reasons), 0) > 0 AS _rejected,
           coalesce(x.reasons, []::VARCHAR[]) AS _rejection_reasons
    FROM acct_rows t LEFT JOIN acct_reasons x ON x._rid = t._rid
)

-- Every customer extract row with the active rules it breaks, in rule order.
cust_rules AS (
    SELECT rule_name, rule_order FROM quality_rules WHERE target_table = 'customer_extracts' AND active
),
cust_rows AS (SELECT row_number() OVER () AS _rid, * FROM customer_extracts),
cust_eval AS (
    SELECT _rid, unnest([
        {'rule_name': 'cust_missing_key', 'hit': customer_id IS NULL},
        {'rule_name': 'cust_missing_tax_id', 'hit': tax_id IS NULL},
        {'rule_name': 'cust_bad_email', 'hit': email NOT LIKE '%_@_%'}
    ], recursive := true)
    FROM cust_rows
),
cust_reasons AS (
    SELECT e._rid, list(e.rule_name ORDER BY r.rule_order) FILTER (WHERE e.hit) AS reasons
    FROM cust_eval e JOIN cust_rules r ON r.rule_name = e.rule_name
    GROUP BY e._rid
),
customer_checked AS (
    SELECT t.* EXCLUDE (_rid),
           coalesce(len(x.reasons), 0) > 0 AS _rejected,
           coalesce(x.reasons, []::VARCHAR[]) AS _rejection_reasons
    FROM cust_rows t LEFT JOIN cust_reasons x ON x._rid = t._rid
)

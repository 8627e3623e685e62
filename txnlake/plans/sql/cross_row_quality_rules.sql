WITH
-- include: txn_checked
,
-- include: customer_history
,
-- include: account_history
,
valid AS (
    SELECT * EXCLUDE (_rejected, _rejection_reasons),
           txn_id IS NOT NULL AND row_number() OVER (
               PARTITION BY txn_id
               ORDER BY landed_at DESC, file_name DESC, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
                        account_id DESC, txn_ts DESC NULLS LAST, txn_type DESC NULLS LAST, channel DESC NULLS LAST,
                        description DESC NULLS LAST, merchant_category DESC NULLS LAST
           ) > 1 AS repeated
    FROM txn_checked WHERE NOT _rejected
), reasoned AS (
    SELECT * EXCLUDE (repeated), list_filter([
        CASE WHEN repeated THEN 'txn_repeated_id' END,
        CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_history WHERE customer_id IS NOT NULL)
             THEN 'txn_unknown_customer' END,
        CASE WHEN account_id NOT IN (SELECT account_id FROM account_history WHERE account_id IS NOT NULL)
             THEN 'txn_unknown_account' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM valid
)
SELECT * EXCLUDE (reasons), len(reasons) > 0 AS _rejected, reasons AS _rejection_reasons FROM reasoned

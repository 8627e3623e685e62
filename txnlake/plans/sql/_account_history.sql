-- include: account_checked
,
acct_clean AS (
    SELECT * EXCLUDE (_variants) FROM (
        SELECT *, count(*) OVER (PARTITION BY batch_id, account_id) AS _variants
        FROM (SELECT DISTINCT * EXCLUDE (_rejected, _rejection_reasons) FROM account_checked WHERE NOT _rejected)
    )
    WHERE _variants = 1 AND account_id IS NOT NULL
),
acct_marked AS (
    SELECT *,
        lag(extracted_at) OVER w IS NULL
        OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
        OR account_type IS DISTINCT FROM lag(account_type) OVER w
        OR balance IS DISTINCT FROM lag(balance) OVER w
        OR status IS DISTINCT FROM lag(status) OVER w
        OR opened_on IS DISTINCT FROM lag(opened_on) OVER w AS _opens
    FROM acct_clean
    WINDOW w AS (PARTITION BY account_id ORDER BY extracted_at)
),
account_history AS (
    SELECT account_id, customer_id, account_type, balance, status, opened_on,
           extracted_at AS _valid_from,
           lead(extracted_at) OVER (PARTITION BY account_id ORDER BY extracted_at) AS _valid_to
    FROM acct_marked WHERE _opens
)

WITH
-- include: txn_checked
, ranked AS (
    SELECT * EXCLUDE (_rejected, _rejection_reasons),
           row_number() OVER (PARTITION BY txn_id ORDER BY landed_at DESC, file_name DESC, amount DESC NULLS LAST,
               -- rows still tied: the greatest remaining columns, NULL lowest
               customer_id DESC NULLS LAST, account_id DESC NULLS LAST, txn_ts DESC NULLS LAST,
               txn_type DESC NULLS LAST, channel DESC NULLS LAST, description DESC NULLS LAST,
               merchant_category DESC NULLS LAST) AS rn
    FROM txn_checked WHERE NOT _rejected AND txn_id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1

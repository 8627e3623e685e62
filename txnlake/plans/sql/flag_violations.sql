SELECT *,
       coalesce(amount <= 0, false)
       OR coalesce(upper(trim(txn_type)) NOT IN ('CREDITO', 'DEBITO'), false)
       OR coalesce(txn_ts > landed_at, false)
       OR ((amount <= 0) IS NULL
           AND (upper(trim(txn_type)) NOT IN ('CREDITO', 'DEBITO')) IS NULL
           AND (txn_ts > landed_at) IS NULL) AS _rejected
FROM txn_landing

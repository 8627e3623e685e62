SELECT * FROM txn_landing
WHERE NOT coalesce(amount <= 0, false)
  AND NOT coalesce(upper(trim(txn_type)) NOT IN ('CREDITO', 'DEBITO'), false)
  AND NOT coalesce(txn_ts > landed_at, false)
  AND ((amount <= 0) IS NOT NULL
       OR (upper(trim(txn_type)) NOT IN ('CREDITO', 'DEBITO')) IS NOT NULL
       OR (txn_ts > landed_at) IS NOT NULL)

WITH
-- include: txn_checked
, distinct_rows AS (
    SELECT file_name, count(*) AS distinct_rows FROM (
        SELECT DISTINCT txn_id, customer_id, account_id, txn_ts, amount, txn_type, channel,
               description, merchant_category, file_name, landed_at FROM txn_checked)
    GROUP BY file_name
)
SELECT c.file_name, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT _rejected) AS accepted,
       count(*) FILTER (WHERE _rejected) AS quarantined,
       any_value(d.distinct_rows) AS distinct_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM txn_checked c JOIN distinct_rows d ON d.file_name = c.file_name
GROUP BY c.file_name

SELECT *,
       sha256(concat_ws('||',
           coalesce(CAST(customer_id AS VARCHAR), ''),
           coalesce(customer_name, ''),
           coalesce(tax_id, ''),
           coalesce(segment, ''),
           coalesce(email, ''),
           coalesce(city, ''),
           coalesce(batch_id, ''),
           coalesce(CAST(timezone('UTC', extracted_at) AS VARCHAR), ''))) AS _row_hash
FROM customer_extracts

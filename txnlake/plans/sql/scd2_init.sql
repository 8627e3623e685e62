SELECT customer_id, customer_name, tax_id, segment, email, city,
       (SELECT min(extracted_at) FROM customer_extracts WHERE batch_id = 'cust-2023-01') AS _valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS _valid_to,
       true AS _is_current
FROM customer_extracts WHERE batch_id = 'cust-2023-01'

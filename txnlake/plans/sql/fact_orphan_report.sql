WITH
-- include: fact
, flagged AS (
    SELECT f.customer_id, f.amount,
           c.customer_id IS NULL AS no_customer,
           a.account_id IS NULL AS no_account,
           a.customer_id IS NOT NULL AND a.customer_id IS DISTINCT FROM f.customer_id AS other_owner
    FROM fact f
    LEFT JOIN customer_history c ON c.customer_id = f.customer_id AND c._valid_to IS NULL
    LEFT JOIN account_history a ON a.account_id = f.account_id AND a._valid_to IS NULL
)
SELECT 'no_customer' AS kind, count(*) FILTER (WHERE no_customer) AS row_count,
       coalesce(sum(amount) FILTER (WHERE no_customer), 0) AS amount,
       count(DISTINCT customer_id) FILTER (WHERE no_customer) AS customers FROM flagged
UNION ALL
SELECT 'no_account', count(*) FILTER (WHERE no_account), coalesce(sum(amount) FILTER (WHERE no_account), 0),
       count(DISTINCT customer_id) FILTER (WHERE no_account) FROM flagged
UNION ALL
SELECT 'other_owner', count(*) FILTER (WHERE other_owner), coalesce(sum(amount) FILTER (WHERE other_owner), 0),
       count(DISTINCT customer_id) FILTER (WHERE other_owner) FROM flagged

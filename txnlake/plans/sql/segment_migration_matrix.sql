WITH
-- include: customer_history
, pairs AS (
    SELECT _valid_from, segment, lag(segment) OVER w AS prev_segment, row_number() OVER w AS rn
    FROM customer_history
    WINDOW w AS (PARTITION BY customer_id ORDER BY _valid_from)
)
SELECT _valid_from AS changed_at, prev_segment AS from_segment, segment AS to_segment, count(*) AS customers
FROM pairs WHERE rn > 1 AND segment IS DISTINCT FROM prev_segment
GROUP BY ALL

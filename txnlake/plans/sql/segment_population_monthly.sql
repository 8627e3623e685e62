WITH
-- include: customer_history
, instants AS (
    SELECT timezone('UTC', unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2024-12-01 00:00:00',
                                                  INTERVAL 1 MONTH))) AS as_of
)
SELECT i.as_of, h.segment, count(*) AS customers
FROM instants i JOIN customer_history h
  ON h._valid_from <= i.as_of AND (h._valid_to IS NULL OR i.as_of < h._valid_to)
GROUP BY ALL

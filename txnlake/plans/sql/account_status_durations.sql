WITH
-- include: account_history
SELECT account_id, status, count(*) AS versions,
       sum(greatest(epoch(least(coalesce(_valid_to, TIMESTAMPTZ '2025-01-01 00:00:00+00'), TIMESTAMPTZ '2025-01-01 00:00:00+00'))
                    - epoch(_valid_from), 0)::BIGINT) AS seconds_in_status
FROM account_history GROUP BY account_id, status

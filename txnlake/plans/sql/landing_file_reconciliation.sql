WITH files AS (
    SELECT file_name, count(*) AS n,
           CASE WHEN regexp_full_match(file_name, 'txn_n[0-9]{3}_[0-9]{8}_(00|06|12|18)(_resend)?\.jsonl')
                THEN try_strptime(substr(file_name, 10, 11), '%Y%m%d_%H') END AS slot
    FROM txn_landing GROUP BY file_name
),
named AS (SELECT *, CASE WHEN slot IS NOT NULL THEN substr(file_name, 5, 4) END AS node FROM files),
expected AS (
    SELECT node, unnest(generate_series((SELECT min(slot) FROM named), (SELECT max(slot) FROM named), INTERVAL 6 HOUR)) AS slot
    FROM (SELECT DISTINCT node FROM named WHERE node IS NOT NULL)
)
SELECT e.node AS source_node, timezone('UTC', e.slot) AS slot_start, count(f.file_name) AS files,
       coalesce(list(f.file_name ORDER BY f.file_name) FILTER (WHERE f.file_name IS NOT NULL), []) AS file_names,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS row_count,
       CASE count(f.file_name) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'duplicated' END AS status
FROM expected e LEFT JOIN named f ON f.node = e.node AND f.slot = e.slot
GROUP BY e.node, e.slot
UNION ALL
SELECT NULL, NULL, count(file_name),
       coalesce(list(file_name ORDER BY file_name) FILTER (WHERE file_name IS NOT NULL), []), CAST(sum(n) AS BIGINT), 'unexpected'
FROM named WHERE slot IS NULL HAVING count(*) > 0

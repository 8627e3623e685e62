SELECT *,
       'txn_landing.parquet' AS _source_file,
       DATE '2025-01-02' AS _ingest_date,
       TIMESTAMPTZ '2025-01-02 03:04:05+00' AS _ingest_ts,
       'run-0001' AS _batch_id,
       'v1.0' AS _schema_version
FROM txn_landing

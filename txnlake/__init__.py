"""txnlake: a PySpark lakehouse for bank transaction data.

Raw landing files and register extracts flow through three layers:

* bronze  - files appended as they land, stamped with lineage columns and a row fingerprint;
* silver  - rows checked against declarative quality rules (rejects quarantined with reasons) and
            type-2 history for the customer and account registers;
* gold    - the enriched transaction fact and per-customer features, plus analytics over them.

Everything is expressed with DataFrame operators so that Catalyst plans the work and the same code
runs on a laptop or on a large cluster.  Subpackages:

``sources``    readers and writers of landing files and stored tables
``functions``  column-level helpers (lineage, fingerprints, UTC calendar parts, money)
``operators``  DataFrame-to-DataFrame building blocks (quality rules, SCD2, skew-safe ordered scans,
               sketches)
``plans``      jobs composed from the operators: silver, gold, analytics, reports, the pipeline
``streaming``  Structured Streaming versions of the ingestion, validation and gold jobs
"""

__version__ = "0.1.0"

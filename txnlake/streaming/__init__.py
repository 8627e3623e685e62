"""Structured Streaming jobs: incremental file ingestion, continuous validation, enrichment,
running aggregates and stateful per-key operators.

Every job takes a checkpoint folder (Spark's record of progress and state) and output folders,
and returns the started ``StreamingQuery``.  With ``available_now=True`` a run processes what has
arrived and stops, so the same code serves scheduled incremental runs and continuous runs; a
restart with the same checkpoint resumes without losing or repeating input.
"""

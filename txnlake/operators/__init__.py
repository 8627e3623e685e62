"""DataFrame-to-DataFrame building blocks: quality rules, SCD2 history, skew-safe ordered scans
and sketches."""

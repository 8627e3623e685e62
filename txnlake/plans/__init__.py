"""Jobs composed from the operators: silver, gold, analytics, reports and the full pipeline."""

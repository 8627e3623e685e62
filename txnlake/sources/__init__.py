"""Readers and writers: landing files in any supported format, and stored Parquet tables."""

"""Readers and writers: Parquet tables, CSV uploads, reports, models and run logs."""

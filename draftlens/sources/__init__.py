"""Readers and writers: the Parquet tables and the raw CSV export lines."""

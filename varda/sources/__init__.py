"""Readers: Parquet tables by name, and the daily HTTP feed fetcher."""

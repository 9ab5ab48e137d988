"""Readers: parquet tables, stored jobs, payload SQL, written packages."""

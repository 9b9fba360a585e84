"""Readers and writers: Parquet tables, API replies, fetches, CSV, JDBC, previews."""

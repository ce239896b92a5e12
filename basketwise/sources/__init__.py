"""Readers and writers: Parquet tables, CSV exports, JDBC databases."""

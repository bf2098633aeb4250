"""Readers and writers: parquet tables, text records, file-backed topics and JDBC."""

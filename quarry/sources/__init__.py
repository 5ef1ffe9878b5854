"""Readers and writers: Parquet tables, CSV, JSON, XML, JDBC and plain text."""

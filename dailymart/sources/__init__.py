"""Readers and writers: landing tables, CSV increments, Parquet tables, JDBC targets."""

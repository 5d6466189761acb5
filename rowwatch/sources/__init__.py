"""Readers and writers: source tables, JDBC, text and CSV files, table extracts."""

"""Readers and writers: Parquet tables, landed JSON arrays, payloads, CSV, catalog."""

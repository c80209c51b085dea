"""Readers and writers: Parquet, CSV, raw JSON, relational databases and scratch space."""

"""Readers and writers: Parquet tables, JSON exports, databases and sinks."""

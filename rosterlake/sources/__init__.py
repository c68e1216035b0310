"""Readers and writers: Parquet tables, TSV, JSON documents and snapshots."""

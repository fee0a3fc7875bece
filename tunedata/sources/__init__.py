"""Readers and writers: Parquet tables, JSON instruction files, stored datasets."""

"""Readers and writers: Parquet tables, files, CSV, SequenceFiles and JDBC."""

"""Readers and writers for legacy feeds, Parquet tables, restartable outputs and the pipe-delimited export."""

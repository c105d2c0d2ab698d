"""Versioned Parquet tables with a row-level change feed."""

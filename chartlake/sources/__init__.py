"""Scans and sinks: landed feed documents, CSV exports and Parquet tables."""

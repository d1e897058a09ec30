"""Parquet tables with atomic writes, consumer-facing views, and scratch storage."""

"""Data quality: checks that gate gold publication, and reports on invalid, stale or missing data."""

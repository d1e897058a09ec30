"""Batch jobs that keep the lakehouse up to date. Each can be safely interrupted and rerun."""

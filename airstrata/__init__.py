"""A bronze, silver and gold lakehouse for hourly air-quality measurements, built on PySpark."""

__version__ = "0.1.0"

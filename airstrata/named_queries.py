"""Every query by name: the public functions of the packages' ``queries`` modules."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "ingest",
    "silver",
    "quality",
    "stations",
    "marts",
    "anomalies",
    "models",
    "monitoring",
    "plans",
    "streaming",
)


def named_queries(
    *packages: str,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The queries of some packages or of all. Each takes a session and the input folder."""
    modules = [
        import_module(f"airstrata.{package}.queries")
        for package in packages or PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }

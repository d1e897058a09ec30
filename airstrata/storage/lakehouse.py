"""Storage location and catalog namespace shared by a set of jobs."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

from airstrata.storage import files
from airstrata.storage.scratch import scratch_folder


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for statements that do not support parameter markers."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class Lakehouse:
    """A root directory for tables and a catalog namespace for views. Test builds get their own pair.

    All state is stored in the directory, so it can be recovered without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str) -> None:
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", namespace):
            raise ValueError(f"not a plain identifier: {namespace!r}")
        self.spark = spark
        self.namespace = namespace
        self.location = files.qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {sql_text(self.location)}"
        )
        catalog_location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if files.qualify_path(spark, catalog_location) != self.location:
            raise ValueError(
                f"namespace {namespace} already lies at {catalog_location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch storage for trial runs."""
        return cls(
            spark, f"{label}_{uuid4().hex[:12]}", scratch_folder(spark, label).path
        )

    def path(self, *parts: str) -> str:
        """Build a path under the lakehouse root."""
        return "/".join((self.location, *parts))

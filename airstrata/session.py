"""Spark session setup and default configuration for these jobs.

The library works with any session and never modifies the configuration of one passed to it.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits partitions skewed by a hot station in joins and table writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Fit ten years of one hourly series in the window buffer, avoiding the external sorter.
    "spark.sql.windowExec.buffer.in.memory.threshold": "100000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch of a job has the same query plans, so cache and reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings, tuned for a few small input files."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        "spark.ui.showConsoleProgress": "false",
        # Without its native library, Hadoop spawns a process for each local file it creates.
        # Skip the per-file checksums and per-write _SUCCESS markers to reduce that overhead.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, with ``settings`` overriding the defaults."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName("airstrata").config(conf=conf).getOrCreate()

"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from airstrata.storage.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """A new, unused folder below ``spark.checkpoint.dir``."""
    return ManagedFolder(spark, _shared_folder(spark), f"{label}-")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The files are deleted on application exit.

    This truncates lineage, avoids recomputation and gives the optimiser size statistics.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(spark, label)
    df.write.parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airstrata-"))
    return sc.getCheckpointDir()

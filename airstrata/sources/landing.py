"""Landing zone for the API request log, stored as JSON Lines partitioned by location."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    length,
    lit,
    struct,
    to_json,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from airstrata.schemas import BIGINT, STRING, columns
from airstrata.sources.inputs import API_PAGES

# location_id is the partition column, so it is omitted from the JSON records.
LINE_SCHEMA = StructType([field for field in API_PAGES if field.name != "location_id"])
# Required to load a page into bronze. All other fields are optional.
_REQUIRED_FIELDS = ("request_id", "run_id", "window_start")
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def page_to_json() -> Column:
    """Serialise a page as one JSON line with microsecond timestamps, omitting null fields."""
    options = {"timestampNTZFormat": _TIME_FORMAT, "ignoreNullFields": "true"}
    return to_json(struct(*LINE_SCHEMA.names), options)


def write_lines(lines: DataFrame, landing_dir: str) -> None:
    """Append the ``line`` column to the landing zone as text, partitioned by ``location_id``."""
    rebalanced = lines.select("location_id", "line").hint("rebalance", "location_id")
    rebalanced.write.mode("append").partitionBy("location_id").text(landing_dir)


def read_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse each landed line into a page with its source ``file``. Missing fields are null.

    A line with malformed JSON or a missing required field is captured in ``corrupt_line``
    without affecting other lines. Filtering on ``location_id`` enables partition pruning.
    """
    lines = spark.read.schema(columns(value=STRING)).text(landing_dir)
    # An empty landing zone has no partition directories to infer the column from.
    location_id = col("location_id") if "location_id" in lines.columns else lit(None)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "corrupt_line"}
    parsed = from_json("value", columns(LINE_SCHEMA, corrupt_line=STRING), options)
    # The inline generator stops Spark from re-parsing each line per filter. It also blocks schema
    # pruning, which would make corrupt record detection depend on the selected columns.
    pages = lines.where(trim("value") != "").select(
        "value",
        location_id.cast(BIGINT).alias("location_id"),
        col("_metadata.file_path").alias("file"),
        inline(array(parsed)),
    )
    null_checks = [col(name).isNull() for name in _REQUIRED_FIELDS]
    corrupt_line = when(reduce(or_, null_checks), col("value")).otherwise(
        col("corrupt_line")
    )
    return pages.withColumn("corrupt_line", corrupt_line).drop("value")


def readable_pages(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed pages with the ``API_PAGES`` schema."""
    return lines.where(col("corrupt_line").isNull()).select(*API_PAGES.names)


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return the corrupt lines and their source files as a side output."""
    return lines.select("location_id", "file", "corrupt_line").dropna(
        subset=["corrupt_line"]
    )


def summarise(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and valid-page statistics per location."""

    def null_if_corrupt(value: Column) -> Column:
        return when(col("corrupt_line").isNull(), value)

    return lines.groupBy("location_id").agg(
        count("*").alias("line_count"),
        count("corrupt_line").alias("corrupt_lines"),
        count_if(null_if_corrupt(col("http_status") == 200)).alias("ok_pages"),
        zeroifnull(F.sum(null_if_corrupt(length("payload")))).alias("payload_chars"),
        F.min(null_if_corrupt(col("load_ts"))).alias("first_load_ts"),
        F.max(null_if_corrupt(col("load_ts"))).alias("last_load_ts"),
    )

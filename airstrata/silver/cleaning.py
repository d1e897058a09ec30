"""Unit conversion, validation and deduplication.

Silver holds one row per station, pollutant and hour, so a *series* (one station and pollutant)
has at most 8,784 rows a year regardless of input volume. The marts can therefore safely use window
functions over a silver series, while raw readings are ranked only within hours of bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit
from pyspark.sql.types import StructType

from airstrata.functions.clock import to_day, with_hour
from airstrata.operators.dedup import keep_max_per_key
from airstrata.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, columns
from airstrata.sources.inputs import RAW_READINGS, Inputs

SERIES = ["location_id", "pollutant"]
SILVER_KEY = [*SERIES, "hour_utc"]

PAGE_RECORD = columns(
    request_id=BIGINT,
    record_no=INT,
    location_id=BIGINT,
    sensor_id=BIGINT,
    parameter=STRING,
    unit=STRING,
    raw_value=DOUBLE,
    ts_utc=TIMESTAMP,
    uncastable=BOOLEAN,
    load_ts=TIMESTAMP,
)


@dataclass(frozen=True)
class Feed:
    """A source of readings, with its raw schema and the columns that identify a reading."""

    name: str
    schema: StructType
    identity: tuple[str, ...]

    @property
    def precedence(self) -> list[str]:
        """Ordering columns for deduplication; the reading with the greatest values is kept."""
        return ["load_ts", "ts_utc", *self.identity]


READINGS = Feed("readings", RAW_READINGS, ("reading_id",))
PAGE_RECORDS = Feed("records", PAGE_RECORD, ("request_id", "record_no"))
FEEDS = {feed.name: feed for feed in (READINGS, PAGE_RECORDS)}


def convert_units(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``pollutant``, ``value``, ``max_plausible``, ``hour_utc`` and ``day_utc``.

    ``value`` is in micrograms per cubic metre. No rows are dropped: if no rule matches the exact
    parameter and unit, the first three columns are null.
    """
    joined = with_hour(readings.join(rules, ["parameter", "unit"], "left"), "ts_utc")
    value = col("raw_value") * col("factor")
    return joined.withColumns({"value": value, "day_utc": to_day("ts_utc")}).drop(
        "factor"
    )


def mark_known_parameters(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_known``: whether any rule matches the parameter's spelling, regardless of unit."""
    known_parameters = rules.select("parameter", lit(True).alias("is_known")).distinct()
    return df.join(known_parameters, "parameter", "left").fillna({"is_known": False})


def is_plausible() -> Column:
    """Check that ``value`` is a number between 0 and ``max_plausible``; null if it is null."""
    return col("value").between(0, col("max_plausible")) & ~isnan("value")


def is_valid() -> Column:
    """Check that a converted reading has a timestamp and a plausible value. Never null."""
    return col("ts_utc").isNotNull() & col("value").isNotNull() & is_plausible()


def get_valid_readings(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert units and return the valid readings, including duplicates and restatements."""
    return convert_units(readings, rules).where(is_valid())


def keep_latest(
    valid_df: DataFrame, feed: Feed = READINGS, value_cols: Sequence[str] = ("value",)
) -> DataFrame:
    """Deduplicate to the highest-precedence reading for each station, pollutant and hour."""
    latest = keep_max_per_key(
        valid_df, ["hour_utc", *SERIES], feed.precedence, value_cols
    )
    return latest.withColumn("day_utc", to_day("hour_utc"))


def valid_readings_from_inputs(inputs: Inputs) -> DataFrame:
    """Return the valid readings from the input tables."""
    return get_valid_readings(inputs.raw_readings, inputs.unit_rules)


def silver_from_inputs(inputs: Inputs) -> DataFrame:
    """Compute silver directly from the input tables, for reports that need no stored layer."""
    return keep_latest(valid_readings_from_inputs(inputs))

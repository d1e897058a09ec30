"""Daily change sets for silver, computed for all days at once instead of replaying each load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, when

from airstrata.functions.clock import to_day
from airstrata.operators.dedup import keep_max_per_key
from airstrata.silver.cleaning import READINGS, SERIES, SILVER_KEY


def daily_change_sets(valid_readings: DataFrame) -> DataFrame:
    """Classify each key in a daily load as insert, update or unchanged, with old and new values."""
    daily_batches = keep_max_per_key(
        valid_readings.withColumn("load_day", to_day("load_ts")),
        key=["hour_utc", *SERIES, "load_day"],
        order=READINGS.precedence,
        carry=["value"],
    )
    old, new = col("old_value"), col("new_value")
    action = (
        when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    key_window = Window.partitionBy("hour_utc", *SERIES).orderBy("load_day")
    return daily_batches.select(
        *SILVER_KEY,
        "load_day",
        "reading_id",
        lag("value").over(key_window).alias("old_value"),
        col("value").alias("new_value"),
    ).withColumn("action", action)
